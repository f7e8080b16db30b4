"""Reading CSV text held as one row per line, with a quarantine for bad lines.

Each line is parsed on its own with native regular expressions, so the work
spreads over all tasks and a broken line cannot shift the fields of the next
one. A line is well-formed when it splits on commas into exactly 27 fields,
each either free of quotes or wholly enclosed in quotes with inner quotes
doubled. Header lines (line 1 of each file) and blank lines are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inspectra import schema as S

# Possessive quantifiers keep the Java matcher from recursing once per
# character, so very long quoted fields cannot overflow its stack.
_QUOTED = r'"(?:[^"]++|"")*+"'
_PLAIN = r'[^",]*+'
_FIELD = f"(?:{_QUOTED}|{_PLAIN})"
_LINE = f"^{_FIELD}(?:,{_FIELD})*+\\z"

BOM = "\ufeff"  # byte-order mark some exports start with


def _normalised_line() -> Column:
    """The line without one trailing carriage return and, on line 1, without a leading BOM."""
    line = F.col("line")
    no_cr = F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)
    return F.when(
        (F.col("line_number") == 1) & no_cr.startswith(BOM), no_cr.substr(F.lit(2), F.length(no_cr))
    ).otherwise(no_cr)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``text`` (line without CR and BOM), ``n_fields`` and ``kind``.

    ``kind`` is header, blank, record, field_count or quoting. One regular
    expression validates the quoting; fields are counted as the commas left
    after quoted sections are removed, plus one.
    """
    staged = lines.select("file_name", "line_number", "line", _normalised_line().alias("text"))
    quoting_ok = F.col("text").rlike(_LINE)
    unquoted = F.regexp_replace(F.col("text"), _QUOTED, "")
    n_fields = F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) + 1
    kind = (
        F.when(F.col("line_number") == 1, "header")
        .when(F.trim(F.col("text")) == "", "blank")
        .when(~quoting_ok, "quoting")
        .when(F.col("n_fields") != len(S.EXPORT_COLUMNS), "field_count")
        .otherwise("record")
    )
    return staged.withColumn("n_fields", F.when(quoting_ok, n_fields)).withColumn("kind", kind)


# Options under which Spark's CSV parser reads a validated line exactly as the rules above define it.
_FROM_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def _split(text: Column, names: tuple[str, ...]) -> Column:
    schema = ", ".join(f"`{c}` string" for c in names)
    return F.from_csv(text, schema, _FROM_CSV_OPTIONS)


def parse_texts(records: DataFrame) -> DataFrame:
    """The 27 export columns of classified record lines (``file_name``, ``line_number``, ``text``).

    Quotes are removed, doubled quotes made single and empty fields are null;
    nothing is trimmed.
    """
    parsed = records.select("file_name", "line_number", _split(F.col("text"), S.EXPORT_COLUMNS).alias("r"))
    return parsed.select(
        "file_name",
        "line_number",
        *[F.when(F.col(f"r.{c}") != "", F.col(f"r.{c}")).alias(c) for c in S.EXPORT_COLUMNS],
    )


def parse_records(lines: DataFrame) -> DataFrame:
    """Well-formed lines as rows of the export's 27 text columns, with file name and line number."""
    return parse_texts(classify_lines(lines).where(F.col("kind") == "record"))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """The quarantine: lines that are neither headers, blank nor well-formed records."""
    classified = classify_lines(lines).where(F.col("kind").isin("quoting", "field_count"))
    return classified.select("file_name", "line_number", "line", F.col("kind").alias("reason"))


def header_problems(lines: DataFrame) -> DataFrame:
    """One row per file whose header does not name the 27 export columns in order."""
    headers = classify_lines(lines.where(F.col("line_number") == 1))
    names = [f"h{i}" for i in range(len(S.EXPORT_COLUMNS))]
    parsed = headers.select("file_name", "text", "n_fields", _split(F.col("text"), tuple(names)).alias("h"))
    cond = F.col("n_fields").isNull() | (F.col("n_fields") != len(S.EXPORT_COLUMNS))
    for name, expected in zip(names, S.EXPORT_COLUMNS):
        got = F.lower(F.regexp_replace(F.trim(F.col(f"h.{name}")), " ", "_"))
        cond = cond | ~got.eqNullSafe(F.lit(expected))
    return parsed.where(cond).select("file_name", "text")
