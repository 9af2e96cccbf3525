"""The version history of every track, so the catalogue can be read as of any date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cadenza.schemas import TRACK_NAMES
from cadenza.session import measured


def _order() -> WindowSpec:
    """The versions of a track from old to new."""
    return Window.partitionBy("id").orderBy(*[F.asc_nulls_first(c) for c in ("valid_from", "_file", "_line")])


def _versions(tracks: DataFrame, landed: DataFrame) -> DataFrame:
    """Catalogue rows and landed lines, each with ``_before``, the fields of the version before it, and ``_same``.

    A copy of a catalogue row is a version that is the same as the one before it.
    """
    no_time, no_file, no_line = (F.lit(None).cast(t) for t in ("timestamp", "string", "long"))
    versions = tracks.select(
        *TRACK_NAMES, no_time.alias("valid_from"), no_file.alias("_file"), no_line.alias("_line"))
    versions = versions.unionByName(landed.select(
        *TRACK_NAMES, F.col("delivered_at").alias("valid_from"), F.col("file_name").alias("_file"), F.col("line_no").alias("_line")))
    fields = F.struct(*TRACK_NAMES)
    return (versions.withColumn("_before", F.lag(fields).over(_order()))
            .withColumn("_same", fields.eqNullSafe(F.col("_before"))))


def track_history(tracks: DataFrame, landed: DataFrame) -> DataFrame:
    """Every version of each track with the time it was valid.

    The first version of an id is its catalogue row, whose start is unknown (null);
    each landed delivery line is a newer one, valid from its delivery on.  A version
    that repeats the one before it in every field is no change and is left out.
    Adds version (from 1), valid_from, valid_to (null while valid) and is_current.

    Of two versions from one delivery the earlier is valid for no time at all.  Both
    windows follow one order of one partitioning, so versions are shuffled and sorted
    once, and a track with very many versions streams through its task.
    """
    changed = _versions(tracks, landed).where("not _same")
    order = _order()
    return changed.select(
        *TRACK_NAMES, F.row_number().over(order).alias("version"), "valid_from",
        F.lead("valid_from").over(order).alias("valid_to"), F.lead(F.lit(True)).over(order).isNull().alias("is_current"))


def as_of(history: DataFrame, when: Column) -> DataFrame:
    """The catalogue as it was at a time: the 19 track columns, one row per id known then."""
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= when)
    return history.where(begun & (F.col("is_current") | (F.col("valid_to") > when))).select(*TRACK_NAMES)


def delivery_changes(tracks: DataFrame, landed: DataFrame, lines: DataFrame, rejects: DataFrame) -> DataFrame:
    """What each delivery did to the catalogue, one row per file_name and delivered_at.

    Landed lines are applied from the earliest on.  n_new counts those that brought an
    unknown id, n_changed those that differ from the id's version before, n_unchanged
    those that repeat it in every field.  n_rejected counts the delivery's rejected
    lines, n_catalogue the ids in the catalogue after it.  Deliveries of which nothing
    landed are listed too, as every delivery in ``lines`` is.

    Counts are summed in each task before they are shuffled.  The catalogue's size runs
    on within each day, from what all earlier days added.
    """
    names = ["n_new", "n_changed", "n_unchanged", "n_rejected"]
    known = F.col("_before").isNotNull()
    tests = {"n_new": ~known, "n_changed": known & ~F.col("_same"), "n_unchanged": F.col("_same")}
    applied = _versions(tracks, landed).where("_line is not null").select(
        F.col("_file").alias("file_name"), F.col("valid_from").alias("delivered_at"),
        *[test.cast("long").alias(n) for n, test in tests.items()], F.lit(0).alias("n_rejected"))
    delivery = ["file_name", "delivered_at"]
    counts = (applied.unionByName(rejects.select(*delivery, *[F.lit(int(n == "n_rejected")).alias(n) for n in names]))
              .unionByName(lines.select(*delivery, *[F.lit(0).alias(n) for n in names]))
              .groupBy(*delivery).agg(*[F.sum(n).alias(n) for n in names])
              .withColumn("_day", F.coalesce(F.unix_date(F.to_date("delivered_at")), F.lit(-2 ** 31))))
    counts = measured(counts, "delivery-counts")
    earlier = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = (counts.groupBy("_day").agg(F.sum("n_new").alias("_new"))
            .select("_day", F.coalesce(F.sum("_new").over(earlier), F.lit(0)).alias("_earlier")))
    so_far = F.sum("n_new").over(Window.partitionBy("_day").orderBy(*delivery[::-1]))
    start = tracks.select("id").distinct().count()
    return counts.join(days, "_day").select(*delivery, *names, (so_far + F.col("_earlier") + start).alias("n_catalogue"))
