"""The daily refresh: deliveries go into the catalogue, and each is accounted for.

Every step's result is a table below one folder, of which each run adds a new snapshot:

* ``landed`` and ``rejects``: the delivered lines, typed or in quarantine with a reason;
* ``catalogue``: one row per track, its newest version;
* ``yearly_feature_summary``: the yearly summary of that catalogue;
* ``deliveries``: what each delivery added, changed, repeated and got wrong.

A run starts from the given catalogue and all deliveries, so running it again, also after
a failure halfway, gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cadenza.operators.deliveries import land_track_deliveries, track_line_rejects
from cadenza.operators.history import delivery_changes
from cadenza.operators.merge import upsert_tracks
from cadenza.operators.trends import yearly_feature_summary
from cadenza.sources.tables import write_snapshot


def refresh_catalogue(tracks: DataFrame, lines: DataFrame, path: str) -> DataFrame:
    """Refresh the tables below ``path`` and return the account of all deliveries."""
    landed = write_snapshot(land_track_deliveries(lines), f"{path}/landed")
    rejects = write_snapshot(track_line_rejects(lines), f"{path}/rejects")
    catalogue = write_snapshot(upsert_tracks(tracks, landed), f"{path}/catalogue")
    write_snapshot(yearly_feature_summary(catalogue), f"{path}/yearly_feature_summary")
    return write_snapshot(delivery_changes(tracks, landed, lines, rejects), f"{path}/deliveries")
