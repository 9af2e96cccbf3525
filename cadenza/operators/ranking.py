"""Top-k helpers shared by the rankings.

A global top-k written as ``orderBy(...).limit(k)`` is planned by Spark as
``TakeOrderedAndProject``: every task keeps only its own best k rows and the
final merge sees k rows per task, so no full sort or shuffle of the input
happens however large it is.  Ties are always broken by a key so that the
result does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def highest_first(measure: str) -> Column:
    """Descending order of a double column, with NaN and null last."""
    return F.desc_nulls_last(F.nanvl(F.col(measure), F.lit(None).cast("double")))


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``."""
    return df.orderBy(*order).limit(k)


def with_rank(df: DataFrame, *order: Column, name: str = "rank") -> DataFrame:
    """Add a 1-based ``rank`` column following ``order``.

    Only for small, already-cut results (a top-k or a per-year table): the
    window has no partition key, so it runs in a single task.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
