"""Watching in which bursts the files of each batch day arrive.

Late and repeated deliveries show as further sessions of their day's folder.  The stream
keeps one small row per delivery, so lines of a delivery may arrive in any number of
batches and in any order, and sessions are right as of the last batch, the open ones
included.  Running a batch again after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.streaming.deliveries import delivery_line_stream
from cadenza.streaming.tables import MergedTable

GAP = "24 hours"


def _counted(rows: DataFrame) -> DataFrame:
    return rows.groupBy("folder", "file_name", "delivered_at").agg(F.sum("n_lines").alias("n_lines"))


def sessions_of(deliveries: DataFrame, gap: str = GAP) -> DataFrame:
    """Deliveries (folder, file_name, delivered_at, n_lines) put together into sessions.

    Within a folder, a delivery that comes ``gap`` or more after the one before it starts
    a new session.  Returns folder, first_at, last_at, n_deliveries and n_lines.
    """
    order = Window.partitionBy("folder").orderBy("delivered_at", "file_name")
    pause = F.col("delivered_at") >= F.lag("delivered_at").over(order) + F.expr(f"interval {gap}")
    return (deliveries.withColumn("_starts", F.coalesce(pause, F.lit(False)).cast("int"))
            .withColumn("_session", F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .groupBy("folder", "_session").agg(F.min("delivered_at").alias("first_at"), F.max("delivered_at").alias("last_at"),
                                               F.count("*").alias("n_deliveries"), F.sum("n_lines").alias("n_lines"))
            .drop("_session"))


class DeliverySessions:
    """Counts a stream of delivery lines into ``state_dir``, on storage that all executors share.

    ``buckets`` is the number of parts in which the deliveries are kept, and belongs to
    ``state_dir``.
    """

    def __init__(self, spark: SparkSession, state_dir: str, buckets: int = 8):
        self.spark, self.root = spark, state_dir.rstrip("/")
        self._deliveries = MergedTable(spark, f"{self.root}/deliveries", "folder string, file_name string, delivered_at timestamp, n_lines long",
                                       "folder", _counted, buckets)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Count one micro-batch; safe to run again for the same batch id."""
        folder = F.regexp_extract("file_name", r"(?s)^(.*)/", 1)
        self._deliveries.update(_counted(batch.select(folder.alias("folder"), "file_name", "delivered_at", F.lit(1).alias("n_lines"))), batch_id)

    def drain(self, source: str, max_files_per_trigger: int | None = None) -> None:
        """Process every file that has arrived in ``source``, then stop."""
        (delivery_line_stream(self.spark, source, max_files_per_trigger).writeStream.foreachBatch(self.process_batch)
         .option("checkpointLocation", f"{self.root}/_checkpoint").trigger(availableNow=True).start().awaitTermination())

    def sessions(self, gap: str = GAP) -> DataFrame:
        """The sessions of every folder as of the last batch."""
        return sessions_of(self._deliveries.read(), gap)
