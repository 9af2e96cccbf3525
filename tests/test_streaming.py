"""The delivery stream lands every line exactly once across stops and restarts.

All delivery lines are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cadenza.operators import deliveries as D
from cadenza.operators import merge as M
from cadenza.operators import trends as Y
from cadenza.schemas import LINE_SCHEMA, TRACK_NAMES
from cadenza.streaming.deliveries import DeliveryStream
from cadenza.streaming.tables import MergedTable
from tests.conftest import track, tracks_df

HEADER = "\t".join(TRACK_NAMES)
T = [dt.datetime(2026, 1, d, 12, 0, 0) for d in (1, 2, 3)]


def line(id, artists="['A']", popularity=60, year=2001, explicit=0, energy="0.5"):
    f = ["0.1", artists, "0.5", "200000", energy, str(explicit), id, "0.0", "1", "0.1",
         "-10.0", "1", "Song", str(popularity), str(year), "0.05", "120.0", "0.5", str(year)]
    return "\t".join(f)


def delivery_rows():
    f1 = [("d1.tsv", 0, T[0], HEADER)] + [
        ("d1.tsv", i, T[0], line(f"x{i}", "['A', 'B']" if i % 2 else "['C']", 40 + i, 2000 + i % 3,
                                 i % 2)) for i in range(1, 9)]
    f1.append(("d1.tsv", 9, T[0], "bad\tline"))
    f2 = [("d2.tsv", 0, T[1], "not the header"), ("d2.tsv", 1, T[1], line("y1"))]
    # d1 delivered again later, and a newer version of x1 in d3
    f1_again = [(f, n, T[2], text) for f, n, _, text in f1[:4]]
    f3 = [("d3.tsv", 0, T[2], HEADER), ("d3.tsv", 1, T[2], line("x1", "['New']", 99, 2002, 1))]
    return f1, f2, f1_again, f3


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stream_equals_batch_across_restarts(spark, tmp_path):
    f1, f2, f1_again, f3 = delivery_rows()
    # The first arrival holds data lines of d1 whose header only comes next.
    arrivals = [f1[3:6], f1[:3] + f1[6:], f2, f1_again, f3]
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    catalogue = tracks_df(spark, [track("x1", "['Old']"), track("z", "['Z']"), track("z", "['Z']")])
    for i, rows in enumerate(arrivals):
        stream = DeliveryStream(spark, state, catalogue)        # a new process each time
        spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.parquet(f"{landing}/part-{i:03d}")
        stream.drain(f"{landing}/*", max_files_per_trigger=1)   # start, drain, stop

    everything = spark.createDataFrame(f1 + f2 + f1_again + f3, LINE_SCHEMA)
    assert sorted_rows(stream.landed()) == sorted_rows(D.land_track_deliveries(everything))
    assert sorted_rows(stream.rejects()) == sorted_rows(D.track_line_rejects(everything))

    landed = D.land_track_deliveries(everything)
    counts = (landed.select(F.explode(F.split("artists", ", ")).alias("a"))
              .select(F.translate("a", "[]'\"?", "").alias("artist"))
              .groupBy("artist").agg(F.count(F.lit(1)).alias("n_songs")))
    assert sorted_rows(stream.artist_song_counts()) == sorted_rows(counts)
    assert sorted_rows(stream.explicit_share_by_year()) == sorted_rows(Y.explicit_share_by_year(landed))
    assert sorted_rows(stream.most_danceable_years()) == sorted_rows(Y.most_danceable_years(landed))
    gaps = [(r[0], round(r[1], 12), r[2], r[3]) for r in stream.energy_popularity_by_year().collect()]
    want = [(r[0], round(r[1], 12), r[2], r[3]) for r in Y.energy_popularity_by_year(landed).collect()]
    assert gaps == want

    merged = {r["id"]: r for r in stream.catalogue().collect()}
    assert merged["x1"]["artists"] == "['New']" and merged["x1"]["source"] == "delivery"
    assert merged["z"]["source"] == "catalogue"
    assert sorted_rows(stream.catalogue()) == sorted_rows(M.upsert_tracks(catalogue, landed))
    popular = counts.join(landed.where("popularity <> 0").select(F.explode(F.split("artists", ", ")).alias("a"))
                          .select(F.translate("a", "[]'\"?", "").alias("artist")).distinct(), "artist", "left_semi")
    assert sorted_rows(stream.artist_popular_counts()) == sorted_rows(popular)
    with pytest.raises(ValueError):
        DeliveryStream(spark, state, catalogue, buckets=9).catalogue()


def test_rerunning_a_batch_changes_nothing(spark, tmp_path):
    f1, f2, _, _ = delivery_rows()
    stream = DeliveryStream(spark, str(tmp_path / "state"))
    first = spark.createDataFrame(f1, LINE_SCHEMA)
    second = spark.createDataFrame(f2, LINE_SCHEMA)
    stream.process_batch(first, 0)
    stream.process_batch(second, 1)
    state = lambda: (sorted_rows(stream.landed()), sorted_rows(stream.artist_song_counts()), sorted_rows(stream.catalogue()))
    before = state()
    stream.process_batch(second, 1)       # a batch re-run after a failure
    stream.process_batch(first, 0)
    assert before == state()


def test_a_merged_table_is_written_by_the_tasks_that_merge(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path / "t"), "k long, n long", "k", lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")), 1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for batch in range(2):
            table.update(spark.range(100).selectExpr("id AS k", "1L AS n"), batch)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted(map(tuple, table.read().collect())) == [(k, 2) for k in range(100)]
    assert len(table.read().inputFiles()) > 1  # no second shuffle into one task per bucket


def test_the_first_merge_computes_its_rows_once(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    add = lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n"))
    table = MergedTable(spark, str(tmp_path / "t"), "k long, n long", "k", add, 4)
    table.update(spark.range(100).selectExpr("nullif(id % 50, 7) AS k", "1L AS n").mapInArrow(counted, "k long, n long"), 0)
    assert seen.value == 100
    table.update(spark.createDataFrame([(None, 1), (3, None), (99, 5)], "k long, n long"), 1)
    want = {k: 2 for k in range(50) if k != 7} | {None: 3, 99: 5}
    assert dict(map(tuple, table.read().collect())) == want


def test_a_batch_reads_landed_lines_only_since_its_files_first_came(spark, tmp_path):
    f1, f2, _, f3 = delivery_rows()
    stream = DeliveryStream(spark, str(tmp_path / "state"))
    for batch, rows in enumerate([f1, f3, f2, f3[:1] + [("d3.tsv", 1, T[2], line("x1")), ("d3.tsv", 2, T[2], line("x2"))]]):
        stream.process_batch(spark.createDataFrame(rows, LINE_SCHEMA), batch)
        if batch == 0:  # unreadable from now on, so reading it would fail
            for part in (tmp_path / "state/landed/batch_id=0").glob("*part-*"):
                part.unlink() if part.name.startswith(".") else part.write_bytes(b"made up: not Parquet")
    landed = lambda batch: [tuple(r) for r in spark.read.parquet(f"{tmp_path}/state/landed/batch_id={batch}").select("file_name", "line_no").collect()]
    assert landed(1) == [("d3.tsv", 1)] and landed(3) == [("d3.tsv", 2)]
