"""Property checks on generated catalogues (names and values are made up)."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
import pytest
from hypothesis import strategies as st

from cadenza.operators import artists as A
from cadenza.operators import trends as Y
from tests.conftest import track, tracks_df

NAMES = st.sampled_from(["Ash", "Bo", " Cy", "D'Arc?", "Sun, Moon", "", "É", "bo"])
ROWS = st.lists(
    st.tuples(st.lists(NAMES, min_size=0, max_size=3), st.integers(0, 100),
              st.integers(1960, 1975), st.integers(0, 1), st.floats(0, 1)),
    min_size=1, max_size=25)


def _frame(spark, rows, partitions=None):
    data = [track(f"t{i}", "[" + ", ".join(f"'{n}'" for n in names) + "]", danceability=d,
                  explicit=e, popularity=p, release_date=str(y), year=y)
            for i, (names, p, y, e, d) in enumerate(rows)]
    return tracks_df(spark, data, partitions)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS)
def test_partitioning_popular_subset_and_shares(spark, rows):
    one, many = _frame(spark, rows), _frame(spark, rows, partitions=5)
    for op in (A.artist_song_counts, A.artist_song_counts_recent):
        assert [tuple(r) for r in op(one).collect()] == [tuple(r) for r in op(many).collect()]
    # Means depend on the order of adding in their last digits, and so may near ties.
    means = [[r["danceability"] if "danceability" in r else r[1] for r in Y.most_danceable_years(df).collect()] for df in (one, many)]
    assert means[0] == pytest.approx(means[1])
    all_counts = {r["artist"]: r["n_songs"] for r in A.artist_summary(one).collect()}
    for r in A.artist_summary(one).collect():
        assert r["n_popular"] <= all_counts[r["artist"]]
        assert r["n_recent"] <= all_counts[r["artist"]]
    for r in Y.explicit_share_all_years(one).collect():
        assert abs(r["explicit_pct"] + r["clean_pct"] - 100.0) < 1e-9
