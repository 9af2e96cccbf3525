"""From delivered text files to the finished reports.

Deliveries kept one row per line are laid out as the text files they came as.  From
there on only these files count: they are read, their headers checked, their lines
typed or put in quarantine with a reason, and every report is made from what is valid.
Each step writes its result below one folder, where it can be inspected:

* ``files/<table>``: one text file per delivered file;
* ``lines/<table>``: every line with its status and, if valid, its typed fields;
* ``reports``: the report lines as text, one folder per report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.plans import popularity as P
from cadenza.plans.reports import ranking_rows, write_reports
from cadenza.schemas import FEATURE_CANDIDATES
from cadenza.session import measured
from cadenza.sources.delimited import GENRE_LINES, TRACK_LINES, LineFormat, parse_lines
from cadenza.sources.line_files import first_deliveries, read_line_files, write_line_files


def read_typed(spark: SparkSession, files: str, fmt: LineFormat, out: str) -> DataFrame:
    """The valid rows of the text files in ``files``.

    All lines are written to ``out`` by status; those that are neither valid nor blank
    are the quarantine, with their text and with the status as the reason.
    """
    parsed = parse_lines(read_line_files(spark, files), fmt)
    (parsed.withColumn("line", F.when(F.col("status") != "valid", F.col("line"))).drop("header_ok")
     .write.partitionBy("status").parquet(out))
    return spark.read.schema(parsed.drop("header_ok").schema).parquet(out).where("status = 'valid'").select(*fmt.names)


def text_file_reports(track_lines: DataFrame, genre_lines: DataFrame, path: str) -> DataFrame:
    """Every report made from text files alone: report, rank, item, value.

    Each file is laid out as first delivered.  ``path`` is a new folder for all that
    the steps write.  Rows with a NaN feature take no part in the models.
    """
    spark = track_lines.sparkSession
    tables = []
    for name, lines, fmt in (("tracks", track_lines, TRACK_LINES), ("genres", genre_lines, GENRE_LINES)):
        write_line_files(first_deliveries(lines), f"{path}/files/{name}")
        tables.append(read_typed(spark, f"{path}/files/{name}", fmt, f"{path}/lines/{name}"))
    tracks, genres = tables
    numbers = {c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c)) for c in FEATURE_CANDIDATES}
    scores = P.model_metric_lines(P.popularity_model_report(tracks.withColumns(numbers))).select(
        F.lit("model_metric_lines").alias("report"), F.col("position").alias("rank"), F.col("metric_name").alias("item"),
        F.col("mse").alias("value"), "line")
    rows = measured(ranking_rows(tracks, genres).where("report <> 'artist_shortest_songs'").unionByName(scores), "report-rows")
    write_reports(rows, f"{path}/reports")
    return rows.drop("line")
