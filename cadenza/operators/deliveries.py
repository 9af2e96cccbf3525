"""Landing delivered track files and auditing them.

A delivery is one file arriving at one time; the same file can be delivered
again later with the same lines.  Landing keeps each (file_name, line_no)
once, from its earliest delivery, so re-running the job or receiving a file
twice never duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.schemas import TRACK_NAMES
from cadenza.sources.delimited import (
    GENRE_LINES, PARSED_TRACK_LINES_SQL, READ_TRACK_LINES_SQL, REJECT_REASONS, TRACK_LINES,
    parse_lines, rejected_rows, strict_rows, valid_rows,
)

LANDED_KEY = ["file_name", "line_no"]


def read_track_lines(lines: DataFrame) -> DataFrame:
    """Typed valid track lines, one row per line as delivered."""
    return valid_rows(parse_lines(lines, TRACK_LINES), TRACK_LINES)


def read_track_lines_strict(lines: DataFrame) -> DataFrame:
    """Typed track lines; fails naming a line when any data line is invalid."""
    return strict_rows(parse_lines(lines, TRACK_LINES), TRACK_LINES)


def track_line_rejects(lines: DataFrame) -> DataFrame:
    """Quarantined track lines with the reason each was rejected."""
    return rejected_rows(parse_lines(lines, TRACK_LINES))


def read_genre_lines(lines: DataFrame) -> DataFrame:
    """Typed valid genre summary lines."""
    return valid_rows(parse_lines(lines, GENRE_LINES), GENRE_LINES)


def genre_line_rejects(lines: DataFrame) -> DataFrame:
    """Quarantined genre lines with the reason each was rejected."""
    return rejected_rows(parse_lines(lines, GENRE_LINES))


def first_delivery(rows: DataFrame, key: list[str] = LANDED_KEY) -> DataFrame:
    """Keep each ``key`` once, from its earliest delivery."""
    w = Window.partitionBy(*key).orderBy(F.asc("delivered_at"))
    return (rows.withColumn("_n", F.row_number().over(w))
            .where(F.col("_n") == 1).drop("_n"))


def land_track_deliveries(lines: DataFrame) -> DataFrame:
    """Valid typed track lines, each (file_name, line_no) once at its earliest delivery."""
    landed = first_delivery(read_track_lines(lines))
    return landed.select("file_name", "line_no", "delivered_at", *TRACK_NAMES)


def delivery_audit(lines: DataFrame) -> DataFrame:
    """One row per delivered file: line counts by outcome, header check, repeat flag.

    The counts come from one aggregation over the parsed lines; the repeat
    flag is a window over the (small) per-delivery result.
    """
    parsed = parse_lines(lines, TRACK_LINES, include_header=True)
    per_delivery = parsed.groupBy("file_name", "delivered_at").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("status") == "blank").alias("n_blank"),
        F.count_if(F.col("status") == "valid").alias("n_valid"),
        F.count_if(F.col("status").isin(*REJECT_REASONS)).alias("n_rejected"),
        F.bool_or("header_ok").alias("header_ok"),
    )
    first_seen = F.min("delivered_at").over(Window.partitionBy("file_name"))
    return per_delivery.withColumn("redelivery", F.col("delivered_at") > first_seen)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the test suite.



LAND_TRACK_DELIVERIES_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name, line_no ORDER BY delivered_at) AS rn
  FROM ({READ_TRACK_LINES_SQL}))
WHERE rn = 1
"""

DELIVERY_AUDIT_SQL = f"""
WITH g AS (
  SELECT file_name, delivered_at, CAST(count(*) AS BIGINT) AS n_lines,
         CAST(count(*) FILTER (WHERE status = 'blank') AS BIGINT) AS n_blank,
         CAST(count(*) FILTER (WHERE status = 'valid') AS BIGINT) AS n_valid,
         CAST(count(*) FILTER (WHERE status IN ('bad_header', 'short_row', 'bad_value')) AS BIGINT)
           AS n_rejected,
         bool_or(header_ok) AS header_ok
  FROM ({PARSED_TRACK_LINES_SQL}) GROUP BY file_name, delivered_at)
SELECT *, delivered_at > min(delivered_at) OVER (PARTITION BY file_name) AS redelivery FROM g
"""
