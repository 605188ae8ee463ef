"""Sinks: Parquet outputs, record outputs and the guard that keeps raw text out of analysis tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Column names that may carry raw review text, compared case-insensitively.
TEXT_COLUMNS = ("text", "review_text", "raw_text")
# Column names the disparity audit may not publish, on top of the text columns.
PROTECTED_COLUMNS = ("gender", "race", "income", "ethnicity", "nationality")


class BannedColumnError(ValueError):
    """An output holds a column it may not publish."""


def parquet_sink(df: DataFrame, path: str, codec: str = "zstd") -> DataFrame:
    """Writes ``df`` as Parquet to a new ``path`` (an empty input keeps its schema) and returns the written table.

    An existing path is an error: outputs are never replaced, so a caller's folder is never deleted.
    """
    df.write.mode("errorifexists").option("compression", codec).parquet(path)
    return df.sparkSession.read.parquet(path)


def record_sink(df: DataFrame, path: str, fmt: str) -> None:
    """Writes JSON Lines (``jsonl``), JSON records (``json``) or CSV with a header (``csv``) to a new path."""
    writer = df.write.mode("errorifexists")
    if fmt in ("jsonl", "json"):
        writer.json(path)
    elif fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        raise ValueError(f"unknown record format {fmt!r}")


def banned_columns(df: DataFrame, banned: tuple[str, ...] = TEXT_COLUMNS) -> list[str]:
    """Columns of ``df`` whose names are banned, compared case-insensitively."""
    names = {b.lower() for b in banned}
    return [c for c in df.columns if c.lower() in names]


def guard_columns(df: DataFrame, banned: tuple[str, ...] = TEXT_COLUMNS, drop: bool = False) -> DataFrame:
    """Refuses (default) or drops columns whose names are banned; other columns keep their order."""
    found = banned_columns(df, banned)
    if found and not drop:
        raise BannedColumnError("refusing to publish banned columns: " + ", ".join(sorted(found)))
    return df.drop(*found) if found else df


def guarded_sink(df: DataFrame, path: str, banned: tuple[str, ...] = TEXT_COLUMNS, drop: bool = False) -> DataFrame:
    """Writes ``df`` as Parquet only after the banned-column check; a refused table writes nothing."""
    return parquet_sink(guard_columns(df, banned, drop), path)
