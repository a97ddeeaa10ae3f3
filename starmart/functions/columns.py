"""Scalar column expressions.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; only ``nfc`` needs Python (Unicode normalisation has no SQL
built-in) and runs as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_DAY = 86_400_000_000
SECONDS_PER_DAY = 86_400


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; other values pass."""
    c = col_or_name(c)
    return F.when(~F.isnan(c), c)


def token_to_null(c: Column | str, token: str = "N/A") -> Column:
    """The exact text ``token`` becomes NULL; other values pass unchanged."""
    c = col_or_name(c)
    return F.when(c.isNull() | (c != F.lit(token)), c)


def null_missing_markers(df: DataFrame, token: str = "N/A") -> DataFrame:
    """Turn NaN in double columns and the exact missing token in text columns into NULL."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            cols.append(nan_to_null(field.name).alias(field.name))
        elif isinstance(field.dataType, T.StringType):
            cols.append(token_to_null(field.name, token).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def scale_to_units(c: Column | str, factor: int) -> Column:
    """``c * factor`` truncated toward zero as a bigint (2.01 million gives 2,009,999 units)."""
    return (nan_to_null(c) * F.lit(float(factor))).cast("bigint")


def epoch_to_utc_date(seconds: Column | str) -> Column:
    """Calendar date in UTC of Unix seconds, whatever the session time zone."""
    s = col_or_name(seconds)
    return F.date_from_unix_date(F.floor(s / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    t = col_or_name(ts)
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(MICROS_PER_DAY)).cast("int"))


def date_key(d: Column | str) -> Column:
    """``yyyymmdd`` of a date as an int."""
    d = col_or_name(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def quarter_label(d: Column | str) -> Column:
    return F.concat(F.lit("Q"), F.quarter(col_or_name(d)).cast("string"))


def month_label(d: Column | str) -> Column:
    """Three-letter English month name, ``Jan`` .. ``Dec``."""
    return F.monthname(col_or_name(d))


def year_month(d: Column | str) -> Column:
    return F.date_format(col_or_name(d), "yyyy-MM")


def is_weekend(d: Column | str) -> Column:
    """True on Saturday and Sunday (``dayofweek`` 7 and 1)."""
    return F.coalesce(F.dayofweek(col_or_name(d)).isin(1, 7), F.lit(False))


def decade_label(year: Column | str) -> Column:
    """The year rounded down to ten followed by ``s``, e.g. ``1990s``."""
    y = col_or_name(year)
    return F.concat((F.floor(y / 10) * 10).cast("bigint").cast("string"), F.lit("s"))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double; NULL when ``den`` is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def percent(num: Column, den: Column) -> Column:
    """``100 * num / den``; NULL on a zero or NULL denominator."""
    return F.lit(100.0) * safe_ratio(num, den)


def is_integral(c: Column | str) -> Column:
    c = col_or_name(c)
    return c == F.floor(c)


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC form of each text (NULL stays NULL)."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else None)


def collapse_space(c: Column | str) -> Column:
    """Trim surrounding white space and turn inner runs of it into one space."""
    c = col_or_name(c)
    trimmed = F.regexp_replace(c, r"^(?U)\s+|(?U)\s+$", "")
    return F.regexp_replace(trimmed, r"(?U)\s+", " ")


def normal_name(c: Column | str) -> Column:
    """Matching form of a title: NFC, white space trimmed and collapsed, lower case."""
    return F.lower(collapse_space(nfc(col_or_name(c))))


def trimmed_lower(c: Column | str) -> Column:
    """Surrounding white space removed, then lower-cased."""
    return F.lower(F.regexp_replace(col_or_name(c), r"^(?U)\s+|(?U)\s+$", ""))
