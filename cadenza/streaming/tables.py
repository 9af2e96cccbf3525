"""Tables that a stream keeps current, one merge per micro-batch.

Rows are dealt over buckets by a hash of their key.  A micro-batch merges its rows
only into the buckets that they fall in: each of these is read, merged and written
anew under the number of the batch.  A reader takes the newest state of every bucket,
so it sees a finished table whatever the number of batches behind it.

A batch reads only what earlier batches wrote and replaces only what it wrote itself,
so running it again after a failure changes nothing.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PLACE = re.compile(r"/buckets=(\d+)/batch=(-?\d+)/bucket=(\d+)/")


class MergedTable:
    """A table kept below ``path``, in which the rows of a ``key`` are merged together.

    ``merge`` takes old and new rows and returns the table's rows for their keys.  The number
    of ``buckets`` belongs to the table and cannot change later; a bucket should fit
    into a few tasks.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str,
                 merge: Callable[[DataFrame], DataFrame], buckets: int):
        self.spark, self.path, self.schema, self.key, self.merge, self.buckets = spark, path, schema, key, merge, buckets

    def _newest(self, before: int | None) -> dict[int, int]:
        """For each bucket the newest batch, of those before ``before``, that wrote it."""
        try:
            files = self.spark.read.schema(self.schema).parquet(self.path).inputFiles()
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        newest: dict[int, int] = {}
        for buckets, batch, bucket in (map(int, _PLACE.search(f).groups()) for f in files):
            if buckets != self.buckets:
                raise ValueError(f"{self.path} has {buckets} buckets, not {self.buckets}")
            if before is None or batch < before:
                newest[bucket] = max(batch, newest.get(bucket, batch))
        return newest

    def _rows(self, newest: dict[int, int]) -> DataFrame:
        """The rows of some buckets, each as the given batch wrote it."""
        places = [f"{self.path}/buckets={self.buckets}/batch={batch}/bucket={bucket}" for bucket, batch in sorted(newest.items())]
        if not places:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*places)

    def read(self, before: int | None = None) -> DataFrame:
        """The table now, or as it was before a batch."""
        return self._rows(self._newest(before))

    def update(self, rows: DataFrame, batch: int) -> None:
        """Merge ``rows`` into the table as the work of ``batch``."""
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        newest = self._newest(batch)
        if len(newest) > 1:  # else no bucket can be spared, and finding those touched would compute the rows twice
            touched = {r[0] for r in rows.select(bucket).distinct().collect()}
            newest = {b: n for b, n in newest.items() if b in touched}
        merged = self.merge(self._rows(newest).unionByName(rows))
        # Merging has dealt the rows over tasks by key; each task adds its own file to a bucket.
        (merged.withColumn("bucket", bucket).write.mode("overwrite").partitionBy("bucket")
         .parquet(f"{self.path}/buckets={self.buckets}/batch={batch}"))
