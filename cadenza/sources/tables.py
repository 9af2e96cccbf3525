"""Typed readers for the catalogue's Parquet tables.

Each reader applies the fixed schema, so a column of the wrong type fails at
read time instead of deep inside a job, and selects columns by name so that
Spark prunes the scan to what a query needs.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cadenza.schemas import GENRE_SCHEMA, LINE_SCHEMA, TRACK_SCHEMA


def read_tracks(spark: SparkSession, path: str) -> DataFrame:
    """The track catalogue, 19 typed columns in positional order."""
    return spark.read.schema(TRACK_SCHEMA).parquet(path)


def read_genres(spark: SparkSession, path: str) -> DataFrame:
    """The genre summary table, 14 typed columns in positional order."""
    return spark.read.schema(GENRE_SCHEMA).parquet(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw delivery lines: file_name, line_no, delivered_at, line."""
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def _newest_snapshot(spark: SparkSession, path: str) -> int:
    """The number of the newest state at ``path``; 0 before the first."""
    try:
        files = spark.read.parquet(path).inputFiles()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0
    return max(int(re.search(r"/snapshot=(\d+)/", f)[1]) for f in files)


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Make ``df`` the newest state of the table at ``path``, and read it back.

    Each state is a snapshot of its own beside the earlier ones, so readers never see
    half of one and a failed write costs nothing.  Only one writer may run at a time.
    """
    spark = df.sparkSession
    place = f"{path}/snapshot={_newest_snapshot(spark, path) + 1}"
    df.write.mode("append").parquet(place)
    return spark.read.schema(df.schema).parquet(place)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest state of a table written by ``write_snapshot``."""
    return spark.read.parquet(f"{path}/snapshot={_newest_snapshot(spark, path)}")
