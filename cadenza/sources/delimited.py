"""Raw delimited delivery lines: header check, typed parsing and quarantine.

Deliveries arrive as text files, kept one row per line
(file_name, line_no, delivered_at, line).  Line 0 of each delivered file is
its header; the data lines are split at every separator with quotes as plain
text, and fields are addressed by position.  Each data line ends in exactly
one status:

* ``blank``      - empty once one trailing CR is dropped; skipped silently;
* ``bad_header`` - the file's header is not the expected column names;
* ``short_row``  - fewer fields than the schema has (extra fields are ignored);
* ``bad_value``  - a numeric field does not parse;
* ``valid``      - typed and kept.

Everything is expressed with built-in column functions, so parsing stays in
generated JVM code.  The header of each delivery is looked up with a join on
(file_name, delivered_at).  The header table has one row per delivery and is
written first: Spark then knows its size and, unless it is large, joins it
without moving the lines.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.schemas import GENRE_COLUMNS, TRACK_COLUMNS
from cadenza.session import measured

# Decimal or exponent numbers, or NaN, for double fields.
DOUBLE_PATTERN = r"^(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN)\z"
# Optionally signed decimal digits for integer fields (range checked by the cast).
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

BOM = "\ufeff"


@dataclass(frozen=True)
class LineFormat:
    """A positional delimited format: separator and typed columns."""

    separator: str
    columns: list[tuple[str, T.DataType]]

    @property
    def header(self) -> str:
        return self.separator.join(n for n, _ in self.columns)

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]


TRACK_LINES = LineFormat("\t", TRACK_COLUMNS)
GENRE_LINES = LineFormat(",", GENRE_COLUMNS)

REJECT_REASONS = ["bad_header", "short_row", "bad_value"]


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def _field(fields: Column, i: int) -> Column:
    return F.get(fields, i)


def _typed(text: Column, dtype: T.DataType) -> Column:
    """The value of one field's text; null where it does not parse as its type."""
    if isinstance(dtype, T.StringType):
        return text
    t = F.trim(text)
    pattern = DOUBLE_PATTERN if isinstance(dtype, T.DoubleType) else INTEGER_PATTERN
    return F.when(t.rlike(pattern), t.try_cast(dtype.simpleString()))


def delivery_headers(lines: DataFrame, fmt: LineFormat) -> DataFrame:
    """One row per delivery (file_name, delivered_at) with ``header_ok``."""
    text = F.regexp_replace(strip_cr(F.col("line")), "^" + BOM, "")
    return (lines.where(F.col("line_no") == 0)
            .select("file_name", "delivered_at", (text == F.lit(fmt.header)).alias("header_ok")))


def parse_lines(lines: DataFrame, fmt: LineFormat, include_header: bool = False,
                headers: DataFrame | None = None) -> DataFrame:
    """Every data line with its status and typed fields.

    Columns: file_name, line_no, delivered_at, line, header_ok, status, then the
    format's columns by position (null unless the status is ``valid``).  With
    ``include_header`` the header lines are kept too, with status ``header``.
    ``headers`` (file_name, delivered_at, header_ok) can be given when the
    headers are known from elsewhere, as in a stream where a file's header may
    have arrived in an earlier batch; by default they are taken from ``lines``.
    """
    if headers is None:
        headers = measured(delivery_headers(lines, fmt), "headers")
    data = lines if include_header else lines.where(F.col("line_no") > 0)
    # Only the text itself goes through the join; it is split afterwards.  Made by a
    # generator, the fields are computed once: Spark copies no filter below one.
    body = strip_cr(F.col("line"))
    split = F.struct(body.alias("_body"), F.split(body, re.escape(fmt.separator), -1).alias("_fields"))
    parsed = (data.select("file_name", "line_no", "delivered_at", "line")
              .join(headers, ["file_name", "delivered_at"], "left")
              .select("file_name", "line_no", "delivered_at", "line",
                      F.coalesce(F.col("header_ok"), F.lit(False)).alias("header_ok"), F.inline(F.array(split))))
    # Values are made once, as columns; the status and the result both read them.
    typed = {f"_{name}": _typed(_field(F.col("_fields"), i), dtype) for i, (name, dtype) in enumerate(fmt.columns)}
    parsed = parsed.withColumns(typed)
    all_ok = F.lit(True)
    for name, dtype in fmt.columns:
        if not isinstance(dtype, T.StringType):
            all_ok = all_ok & F.col(f"_{name}").isNotNull()
    status = (F.when(F.col("line_no") == 0, "header")
              .when(F.col("_body") == "", "blank")
              .when(~F.col("header_ok"), "bad_header")
              .when(F.size("_fields") < len(fmt.columns), "short_row")
              .when(~all_ok, "bad_value")
              .otherwise("valid"))
    with_status = parsed.withColumn("status", status)
    valid = F.col("status") == "valid"
    return with_status.select(
        "file_name", "line_no", "delivered_at", "line", "header_ok", "status",
        *[F.when(valid, F.col(f"_{name}")).alias(name) for name in fmt.names])


def valid_rows(parsed: DataFrame, fmt: LineFormat) -> DataFrame:
    """Typed valid lines: file_name, line_no, delivered_at and the format's columns."""
    return parsed.where(F.col("status") == "valid").select(
        "file_name", "line_no", "delivered_at", *fmt.names)


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """Quarantined lines: file_name, line_no, delivered_at, line, reason."""
    return parsed.where(F.col("status").isin(*REJECT_REASONS)).select(
        "file_name", "line_no", "delivered_at", "line", F.col("status").alias("reason"))


class MalformedLinesError(ValueError):
    """Raised by a strict read when a data line is invalid."""


def strict_rows(parsed: DataFrame, fmt: LineFormat) -> DataFrame:
    """Valid lines, or an error naming an invalid line when there is one.

    The check runs as a small Spark job (at most one rejected line reaches the
    driver) before anything is returned, so a failed strict read writes
    nothing.
    """
    bad = rejected_rows(parsed).select("file_name", "line_no", "delivered_at", "reason").limit(1).collect()
    if bad:
        r = bad[0]
        raise MalformedLinesError(
            f"invalid line {r['line_no']} of {r['file_name']} "
            f"(delivered {r['delivered_at']}): {r['reason']}")
    return valid_rows(parsed, fmt)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the parser, built from the same formats:
# a view ``parsed_<table>`` with every data line's status and typed fields.

def _duck_parse_sql(table: str, fmt: LineFormat, include_header: bool = False) -> str:
    sep = "chr(9)" if fmt.separator == "\t" else "','"
    body = "CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END"
    fields, checks = [], []
    for i, (name, dtype) in enumerate(fmt.columns, start=1):
        raw = f"f[{i}]"
        t = f"trim({raw}, ' ')"
        if isinstance(dtype, T.StringType):
            fields.append(f"{raw} AS {name}")
            continue
        if isinstance(dtype, T.DoubleType):
            ok = f"coalesce(regexp_full_match({t}, '{DOUBLE_PATTERN[1:-2]}'), false)"
            fields.append(f"CASE WHEN {ok} THEN CAST({t} AS DOUBLE) END AS {name}")
        else:
            sql_t = "BIGINT" if isinstance(dtype, T.LongType) else "INTEGER"
            ok = (f"(coalesce(regexp_full_match({t}, '{INTEGER_PATTERN[1:-2]}'), false) "
                  f"AND TRY_CAST({t} AS {sql_t}) IS NOT NULL)")
            fields.append(f"CASE WHEN {ok} THEN TRY_CAST({t} AS {sql_t}) END AS {name}")
        checks.append(ok)
    all_ok = " AND ".join(checks)
    keep = "" if include_header else "WHERE l.line_no > 0"
    return f"""
WITH h AS (
  SELECT file_name, delivered_at,
         (CASE WHEN starts_with(b, chr(65279)) THEN substr(b, 2) ELSE b END) = '{fmt.header}' AS header_ok
  FROM (SELECT file_name, delivered_at, {body} AS b FROM {table} WHERE line_no = 0)),
d AS (
  SELECT l.file_name, l.line_no, l.delivered_at, l.line, coalesce(h.header_ok, false) AS header_ok,
         CASE WHEN suffix(l.line, chr(13)) THEN left(l.line, length(l.line) - 1) ELSE l.line END AS body
  FROM {table} l LEFT JOIN h USING (file_name, delivered_at) {keep}),
s AS (SELECT *, string_split(body, {sep}) AS f FROM d),
p AS (
  SELECT file_name, line_no, delivered_at, line, header_ok,
         CASE WHEN line_no = 0 THEN 'header'
              WHEN body = '' THEN 'blank'
              WHEN NOT header_ok THEN 'bad_header'
              WHEN len(f) < {len(fmt.columns)} THEN 'short_row'
              WHEN NOT ({all_ok}) THEN 'bad_value'
              ELSE 'valid' END AS status,
         {", ".join(fields)}
  FROM s)
SELECT * FROM p"""


def _duck_valid_sql(table: str, fmt: LineFormat) -> str:
    return (f"SELECT file_name, line_no, delivered_at, {', '.join(fmt.names)} "
            f"FROM ({_duck_parse_sql(table, fmt)}) WHERE status = 'valid'")


def _duck_rejects_sql(table: str, fmt: LineFormat) -> str:
    return (f"SELECT file_name, line_no, delivered_at, line, status AS reason "
            f"FROM ({_duck_parse_sql(table, fmt)}) "
            f"WHERE status IN ('bad_header', 'short_row', 'bad_value')")


PARSED_TRACK_LINES_SQL = _duck_parse_sql("track_lines", TRACK_LINES, include_header=True)
READ_TRACK_LINES_SQL = _duck_valid_sql("track_lines", TRACK_LINES)
TRACK_LINE_REJECTS_SQL = _duck_rejects_sql("track_lines", TRACK_LINES)
READ_GENRE_LINES_SQL = _duck_valid_sql("genre_lines", GENRE_LINES)
GENRE_LINE_REJECTS_SQL = _duck_rejects_sql("genre_lines", GENRE_LINES)


# ---------------------------------------------------------------------------
# Delimited text files read directly (one header line per file, then one
# record per line), for catalogues kept as plain .tsv / .csv files.

def _read_text_records(spark, path: str, fmt: LineFormat) -> DataFrame:
    strings = T.StructType([T.StructField(n, T.StringType()) for n in fmt.names]
                           + [T.StructField("_malformed", T.StringType())])
    return (spark.read.schema(strings)
            .option("sep", fmt.separator).option("header", True)
            .option("quote", "\u0000").option("escape", "\u0000")   # quotes are plain text
            .option("nullValue", "\u0000")                          # empty stays empty
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_malformed")
            .csv(path)
            .withColumn("_file", F.input_file_name()))


def read_delimited(spark, path: str, fmt: LineFormat, strict: bool = False) -> DataFrame:
    """Typed records from delimited text files with one header line each.

    Spark's CSV reader splits the lines (quotes as plain text, fields kept
    untrimmed, blank lines skipped, the header line of every file dropped);
    the same field rules as for delivery lines then decide validity: at least
    as many fields as the format has (extras ignored) and every numeric field
    parsing.  Invalid records are dropped, or with ``strict`` the read fails
    naming a file.  Header names are not checked here; audited deliveries go
    through ``parse_lines``.
    """
    raw = _read_text_records(spark, path, fmt)
    n_fields = F.size(F.split(F.col("_malformed"), re.escape(fmt.separator), -1))
    short = F.col("_malformed").isNotNull() & (n_fields < len(fmt.columns))
    typed = [_typed(F.col(name), dtype) for name, dtype in fmt.columns]
    all_ok = F.lit(True)
    for value, (_, dtype) in zip(typed, fmt.columns):
        if not isinstance(dtype, T.StringType):
            all_ok = all_ok & value.isNotNull()
    status = F.when(short, "short_row").when(~all_ok, "bad_value").otherwise("valid")
    checked = raw.withColumn("_status", status)
    if strict:
        bad = checked.where(F.col("_status") != "valid").select("_file", "_status").limit(1).collect()
        if bad:
            raise MalformedLinesError(f"invalid record in {bad[0]['_file']}: {bad[0]['_status']}")
    return checked.where(F.col("_status") == "valid").select(
        *[value.alias(name) for value, name in zip(typed, fmt.names)])


def read_tracks_text(spark, path: str, strict: bool = False) -> DataFrame:
    """Tracks from tab-separated files in the 19-column positional layout."""
    return read_delimited(spark, path, TRACK_LINES, strict)


def read_genres_text(spark, path: str, strict: bool = False) -> DataFrame:
    """Genre summaries from comma-separated files in the 14-column layout."""
    return read_delimited(spark, path, GENRE_LINES, strict)


def write_delimited(df: DataFrame, path: str, fmt: LineFormat) -> None:
    """Write rows in the positional layout as delimited text with a header line."""
    (df.select(*[F.col(n).cast("string").alias(n) for n in fmt.names]).write.mode("overwrite")
     .option("sep", fmt.separator).option("header", True)
     .option("quote", "\u0000").option("escape", "\u0000").option("nullValue", "")
     .csv(path))
