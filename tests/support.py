"""Helpers shared by the tests."""

from __future__ import annotations


def rows(df, *cols):
    """Rows of df as sorted tuples of the given columns (all columns by default)."""
    cols = cols or tuple(df.columns)
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())
