"""Parse raw sales-export CSV lines into typed rows, setting bad lines aside.

Input rows are ``(file_name, line_no, line, landed_at)``: one row per physical
line of an export file, line 1 being the header. Parsing runs entirely in
built-in expressions: a regular expression checks the line's quoting grammar
and extracts its fields, so every line is handled in the JVM, in parallel, with
no Python per row.

Rules:
  * a leading U+FEFF and one trailing carriage return are removed first;
    lines then empty, and line 1 of each file, are skipped;
  * fields are separated by commas; a field starting with a double quote is
    quoted, runs to the closing quote, and ``""`` inside it is one quote;
    unquoted fields are kept verbatim, not trimmed;
  * a good line has exactly 11 fields, an integer Rank, and each of Year and
    the five sales fields empty, ``N/A`` or a decimal number;
  * empty fields and ``N/A`` become NULL in every column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import SALES_COLUMNS

# Possessive repeats match the same fields without recursing, whatever their length.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^,"][^,]*+|'
LINE_GRAMMAR = rf"^(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
FIELD_PATTERN = rf",({_FIELD})"
# \z, unlike $, doesn't match before a final line break.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"

NUMERIC_FIELDS = ["Year", "NA_Sales", "EU_Sales", "JP_Sales", "Other_Sales", "Global_Sales"]
TEXT_FIELDS = ["Name", "Platform", "Genre", "Publisher"]

FIELD_COUNT = "field_count"
BAD_NUMBER = "bad_number"


def clean_line(line) -> F.Column:
    """The line without a leading byte-order mark and one trailing carriage return."""
    no_bom = F.regexp_replace(line, "^\ufeff", "")
    return F.regexp_replace(no_bom, "\r\\z", "")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Classify and parse every data line.

    Returns ``file_name, line_no, landed_at, line`` (cleaned), ``reason`` (NULL for a good
    line, else ``field_count`` or ``bad_number``) and the eleven typed export
    columns (meaningful only when ``reason`` is NULL).
    """
    cleaned = lines.select(
        "file_name", "line_no", "landed_at", clean_line(F.col("line")).alias("line")
    ).filter((F.col("line_no") != 1) & (F.col("line") != ""))

    fields = F.regexp_extract_all(F.concat(F.lit(","), F.col("line")), F.lit(FIELD_PATTERN), 1)
    unquoted = F.transform(
        fields,
        lambda f: F.when(
            f.startswith('"'), F.replace(F.substring(f, 2, F.length(f) - 2), F.lit('""'), F.lit('"'))
        ).otherwise(f),
    )
    staged = cleaned.select(
        "*",
        F.col("line").rlike(LINE_GRAMMAR).alias("_grammar_ok"),
        unquoted.alias("_v"),
    )

    def raw(name: str) -> F.Column:
        return F.try_element_at(F.col("_v"), F.lit(SALES_COLUMNS.index(name) + 1))

    def value(name: str) -> F.Column:
        v = raw(name)
        return F.when((v != "") & (v != "N/A"), v)

    shape_ok = F.col("_grammar_ok") & (F.size("_v") == len(SALES_COLUMNS))
    rank_ok = raw("Rank").rlike(INTEGER_PATTERN) & raw("Rank").try_cast("bigint").isNotNull()
    numbers_ok = F.lit(True)
    for name in NUMERIC_FIELDS:
        numbers_ok = numbers_ok & F.coalesce(value(name).rlike(DECIMAL_PATTERN), F.lit(True))
    reason = F.when(~shape_ok, F.lit(FIELD_COUNT)).when(~(rank_ok & numbers_ok), F.lit(BAD_NUMBER))

    typed = []
    for name in SALES_COLUMNS:
        if name == "Rank":
            typed.append(value(name).try_cast("bigint").alias(name))
        elif name in NUMERIC_FIELDS:
            typed.append(value(name).try_cast("double").alias(name))
        else:
            typed.append(value(name).alias(name))
    return staged.select("file_name", "line_no", "landed_at", "line", reason.alias("reason"), *typed)


def good_rows(parsed: DataFrame) -> DataFrame:
    """Typed sales rows of the lines that parsed: ``file_name, line_no`` and the export columns."""
    return parsed.filter(F.col("reason").isNull()).select("file_name", "line_no", *SALES_COLUMNS)


def bad_rows(parsed: DataFrame) -> DataFrame:
    """Quarantined lines: ``file_name, line_no, line, reason``."""
    return parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
