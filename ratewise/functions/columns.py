"""Column expressions shared by every track.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_or_name(c: Column | str) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def space_trim(c: Column | str) -> Column:
    """Removes leading and trailing spaces only (tabs and newlines stay)."""
    return F.trim(col_or_name(c))


def ws_trim(c: Column | str) -> Column:
    """Removes leading and trailing white space of any kind."""
    return F.regexp_replace(col_or_name(c), r"^\s+|\s+$", "")


def word_count(text: Column | str) -> Column:
    """Pieces of the space-trimmed text split on single spaces: '' is one word, a double space adds one.

    NULL text gives NULL.
    """
    t = col_or_name(text)
    return F.when(t.isNotNull(), F.size(F.split(space_trim(t), " ", -1)))


def char_count(text: Column | str) -> Column:
    """Characters (Unicode code points) of the text."""
    return F.length(col_or_name(text))


def first_category(categories: Column | str, blank: str | None = None, keep_blank: bool = False) -> Column:
    """First comma token of a category list, space-trimmed.

    NULL or blank input gives ``blank`` (NULL by default). With ``keep_blank`` a blank token stays ''
    and only NULL input maps to ``blank``.
    """
    c = col_or_name(categories)
    token = space_trim(F.substring_index(c, ",", 1))
    if keep_blank:
        return F.when(c.isNull(), F.lit(blank)).otherwise(token)
    return F.when(c.isNull() | (token == ""), F.lit(blank)).otherwise(token)


def normalized_city(city: Column | str) -> Column:
    """Lower-cased city with surrounding spaces removed; raw spellings collapse onto it."""
    return F.lower(space_trim(city))


def year_month(d: Column | str) -> Column:
    """'YYYY-MM' of a date."""
    return F.date_format(col_or_name(d), "yyyy-MM")


def year_quarter(d: Column | str) -> Column:
    """'YYYY-Qn' of a date."""
    d = col_or_name(d)
    return F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string"))


def safe_div(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def sample_std(n: Column, s: Column, ss: Column) -> Column:
    """Sample standard deviation from a count, a sum and a sum of squares; NULL under two values."""
    var = (ss - s * s / n) / (n - F.lit(1))
    return F.when(n >= 2, F.sqrt(F.greatest(var, F.lit(0.0))))


def guarded_corr(sxy: Column, sxx: Column, syy: Column) -> Column:
    """Pearson correlation from centred sums; NULL when either side is constant."""
    return F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def pearson(x: Column | str, y: Column | str) -> Column:
    """Aggregate Pearson correlation over rows where both values are present; NULL on constant input."""
    x, y = col_or_name(x).cast("double"), col_or_name(y).cast("double")
    return guarded_corr(F.regr_sxy(y, x), F.regr_sxx(y, x), F.regr_syy(y, x))
