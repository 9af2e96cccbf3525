"""Continuous landing of delivery lines, exactly once across restarts.

Delivery lines (file_name, line_no, delivered_at, line) arrive as Parquet
files in a landing folder, in delivered_at order.  ``DeliveryStream`` reads
them with Structured Streaming and handles every micro-batch with
``foreachBatch``; Spark's checkpoint records which files each batch holds, so
after a stop the stream resumes with the next unprocessed file and a batch
that was interrupted is re-run with exactly the same input.

Each batch writes its outputs under its own batch id, always in overwrite
mode, and only reads what earlier batches wrote.  Re-running a batch
therefore replaces its own output instead of adding to it, which makes every
result exactly-once:

``headers/batch_id=N``   file headers seen in batch N (one row per delivery)
``pending/batch_id=N``   data lines still waiting for their file's header
``landed/batch_id=N``    valid lines landed by batch N, each (file_name,
                         line_no) once overall, from its earliest delivery
``rejects/batch_id=N``   quarantined lines with their reasons

Every batch also merges what it landed into three tables, which are current once
it ends: ``catalogue`` (the newest version of each track), ``artists`` (credit
counts) and ``years`` (sums behind the yearly reports).

Batches may split a delivery anywhere: a data line whose header has not
arrived yet waits in ``pending`` and is parsed once the header is known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.errors import AnalysisException

from cadenza.functions.credits import credit_names
from cadenza.operators.deliveries import LANDED_KEY, first_delivery
from cadenza.operators.merge import TRACK_ORDER, catalogue_versions, delivered_versions, newest_versions
from cadenza.operators.trends import energy_gap, energy_verdicts
from cadenza.schemas import LINE_SCHEMA, TRACK_NAMES, TRACK_SCHEMA
from cadenza.sources.delimited import (
    TRACK_LINES, delivery_headers, parse_lines, rejected_rows, strip_cr, valid_rows,
)
from cadenza.streaming.tables import MergedTable

HEADER_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("delivered_at", T.TimestampType()),
    T.StructField("header_ok", T.BooleanType()),
])
POPULAR_THRESHOLD = 50


def delivery_line_stream(spark: SparkSession, source: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of the delivery-line files arriving in ``source``."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _artist_counts(landed: DataFrame) -> DataFrame:
    """Per credit name: all credits and credits on non-zero-popularity lines."""
    credits = landed.select("popularity", F.explode(credit_names("artists")).alias("artist"))
    popular = F.col("popularity").isNotNull() & (F.col("popularity") != 0)
    return credits.groupBy("artist").agg(F.count(F.lit(1)).alias("n"),
                                         F.count_if(popular).alias("n_popular"))


def _year_sums(landed: DataFrame) -> DataFrame:
    """Per year: danceability sum and count, and the popular-line measures."""
    popular = F.coalesce(F.col("popularity") > POPULAR_THRESHOLD, F.lit(False))
    return landed.groupBy("year").agg(
        F.sum("danceability").alias("dance_sum"),
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(popular, energy_gap())).alias("gap_sum"),
        F.count_if(popular).alias("n_popular"),
        F.count_if(popular & (F.col("explicit") == 1)).alias("n_explicit"),
        F.count_if(popular & (F.col("explicit") == 0)).alias("n_clean"))


def _added(key: str):
    """A merge that adds up all other columns."""
    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy(key).agg(*[F.sum(c).alias(c) for c in rows.columns if c != key])
    return merge


class DeliveryStream:
    """Lands a stream of track delivery lines into ``state_dir``, exactly once.

    ``state_dir`` must be on storage every executor and the driver can reach
    (the cluster's checkpoint folder is a natural parent).  ``tracks`` is the
    catalogue that deliveries are merged into; it is taken over when the stream
    first starts.  ``buckets`` is the number of parts in which the catalogue and
    the artist counts are kept, and belongs to ``state_dir``.
    """

    def __init__(self, spark: SparkSession, state_dir: str, tracks: DataFrame | None = None, buckets: int = 8):
        self.spark = spark
        self.root = state_dir.rstrip("/")
        self.tracks = tracks
        versions = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TRACK_SCHEMA)
        self._catalogue = MergedTable(spark, self._path("catalogue"), f"{versions}, source string, updated_at timestamp, _file string, _line long",
                                      "id", newest_versions, buckets)
        self._artists = MergedTable(spark, self._path("artists"), "artist string, n long, n_popular long", "artist", _added("artist"), buckets)
        self._years = MergedTable(spark, self._path("years"), "year int, dance_sum double, n long, gap_sum double, n_popular long, "
                                  "n_explicit long, n_clean long", "year", _added("year"), 1)

    # -- paths and reads ---------------------------------------------------

    def _path(self, name: str, batch_id: int | None = None) -> str:
        base = f"{self.root}/{name}"
        return base if batch_id is None else f"{base}/batch_id={batch_id}"

    @property
    def checkpoint(self) -> str:
        return self._path("_checkpoint")

    def _read(self, name: str, schema: T.StructType, required: bool = False) -> DataFrame:
        """A table of the stream's state; empty before its first batch.

        With ``required`` a missing table is an error: lines that were landed in
        earlier batches would otherwise land again.
        """
        full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
        try:
            return self.spark.read.schema(full).parquet(self._path(name))
        except AnalysisException as error:
            if required or error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], full)

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self._path(name, batch_id))

    # -- one micro-batch ---------------------------------------------------

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch; safe to run again for the same batch id."""
        batch = batch.persist()
        try:
            self._process(batch, batch_id)
        finally:
            batch.unpersist()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        self._write(delivery_headers(batch, TRACK_LINES), "headers", batch_id)
        arrived = self._read("headers", HEADER_SCHEMA).where(F.col("batch_id") <= batch_id)
        headers = arrived.drop("batch_id")
        waiting = (self._read("pending", LINE_SCHEMA)
                   .where(F.col("batch_id") == batch_id - 1).drop("batch_id"))
        candidates = batch.where(F.col("line_no") > 0).unionByName(waiting)

        known = candidates.join(headers.select("file_name", "delivered_at"),
                                ["file_name", "delivered_at"], "left_semi")
        self._write(candidates.join(headers.select("file_name", "delivered_at"),
                                    ["file_name", "delivered_at"], "left_anti"),
                    "pending", batch_id)

        parsed = parse_lines(known, TRACK_LINES, headers=headers).persist()
        new = None
        try:
            self._write(rejected_rows(parsed), "rejects", batch_id)
            new = first_delivery(valid_rows(parsed, TRACK_LINES))
            earlier = self._landed_before(batch_id, parsed.select("file_name").distinct(), arrived)
            if earlier is not None:
                new = new.join(earlier, LANDED_KEY, "left_anti")
            new = new.select("file_name", "line_no", "delivered_at", *TRACK_NAMES).persist()
            self._write(new.sortWithinPartitions("file_name", "line_no"), "landed", batch_id)
            self._merge(new, batch_id)
        finally:
            parsed.unpersist()
            if new is not None:
                new.unpersist()

    def _landed_before(self, batch_id: int, files: DataFrame, headers: DataFrame) -> DataFrame | None:
        """Keys of the lines of ``files`` that earlier batches landed; None if there can be none.

        No line lands before a header of its file has arrived, so only the batches since
        the first of these headers are read.
        """
        landed = self._read("landed", _landed_schema(), required=batch_id > 0)
        if batch_id == 0:
            return None
        since = headers.join(files, "file_name", "left_semi").agg(F.min("batch_id")).first()[0]
        if since is None or since == batch_id:
            return None
        return (landed.where((F.col("batch_id") >= since) & (F.col("batch_id") < batch_id))
                .select(*LANDED_KEY).join(files, "file_name", "left_semi"))

    def _merge(self, new: DataFrame, batch_id: int) -> None:
        versions = delivered_versions(new)
        if batch_id == 0 and self.tracks is not None:
            versions = versions.unionByName(catalogue_versions(self.tracks))
        self._catalogue.update(versions, batch_id)
        self._artists.update(_artist_counts(new), batch_id)
        self._years.update(_year_sums(new), batch_id)

    # -- running the stream ------------------------------------------------

    def start(self, lines: DataFrame, available_now: bool = True,
              processing_time: str | None = None) -> StreamingQuery:
        """Start the landing query over a streaming DataFrame of delivery lines.

        ``available_now`` processes everything that has arrived and stops;
        otherwise the query runs continuously with the given trigger interval.
        """
        writer = (lines.writeStream.foreachBatch(self.process_batch)
                  .option("checkpointLocation", self.checkpoint))
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()

    def drain(self, source: str, max_files_per_trigger: int | None = None) -> None:
        """Process every file that has arrived in ``source``, then stop."""
        query = self.start(delivery_line_stream(self.spark, source, max_files_per_trigger))
        query.awaitTermination()

    # -- results -----------------------------------------------------------

    def landed(self) -> DataFrame:
        """Every landed line: file_name, line_no, delivered_at and the 19 track fields."""
        return self._read("landed", _landed_schema()).drop("batch_id")

    def rejects(self) -> DataFrame:
        """Quarantined lines so far, plus lines whose file header never arrived."""
        recorded = self._read("rejects", _reject_schema()).drop("batch_id")
        headers = self._read("headers", HEADER_SCHEMA).select("file_name", "delivered_at")
        waited = self._read("pending", LINE_SCHEMA).drop("batch_id").dropDuplicates(
            ["file_name", "line_no", "delivered_at"])
        orphans = (waited.join(headers, ["file_name", "delivered_at"], "left_anti")
                   .where(strip_cr(F.col("line")) != "")
                   .select("file_name", "line_no", "delivered_at", "line",
                           F.lit("bad_header").alias("reason")))
        return recorded.unionByName(orphans)

    def catalogue(self) -> DataFrame:
        """The catalogue merged with every landed version, as of the last batch."""
        return self._catalogue.read().drop(*TRACK_ORDER)

    def artist_song_counts(self) -> DataFrame:
        """Credits per name over all landed lines: artist, n_songs."""
        return self._artists.read().select("artist", F.col("n").alias("n_songs"))

    def artist_popular_counts(self) -> DataFrame:
        """Credits per name over landed lines with non-zero popularity."""
        return self._artists.read().where("n_popular > 0").select("artist", F.col("n_popular").alias("n_songs"))

    def _yearly(self) -> DataFrame:
        return self._years.read().select(
            "year", (F.col("dance_sum") / F.col("n")).alias("avg_danceability"), "n_popular",
            F.try_divide("gap_sum", "n_popular").alias("mean_gap"), "n_explicit", "n_clean")

    def most_danceable_years(self, k: int = 5) -> DataFrame:
        """The ``k`` years with the highest mean danceability over landed lines."""
        means = self._yearly().select("year", "avg_danceability")
        return means.orderBy(F.desc("avg_danceability"), F.asc("year")).limit(k)

    def energy_popularity_by_year(self) -> DataFrame:
        """Yearly mean popularity-energy gap and verdicts among popular landed lines."""
        g = self._yearly().where(F.col("n_popular") > 0)
        return g.select("year", "mean_gap", *energy_verdicts(F.col("mean_gap"))).orderBy("year")

    def explicit_share_by_year(self) -> DataFrame:
        """Yearly explicit and clean shares among popular landed lines (both kinds present)."""
        g = self._yearly().where((F.col("n_explicit") > 0) & (F.col("n_clean") > 0))
        total = F.col("n_explicit") + F.col("n_clean")
        return g.select("year", "n_explicit", "n_clean",
                        (F.lit(100.0) * F.col("n_explicit") / total).alias("explicit_pct"),
                        (F.lit(100.0) * F.col("n_clean") / total).alias("clean_pct")).orderBy("year")


def _landed_schema() -> T.StructType:
    return T.StructType(LINE_SCHEMA.fields[:3] + TRACK_SCHEMA.fields)


def _reject_schema() -> T.StructType:
    return T.StructType(LINE_SCHEMA.fields + [T.StructField("reason", T.StringType())])
