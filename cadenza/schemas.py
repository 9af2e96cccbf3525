"""Fixed positional schemas of the catalogue tables.

The catalogue's delimited files carry no usable type information: fields are
addressed by position, so the column order below is part of the format.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Track columns in their positional order (position 0 first).
TRACK_COLUMNS = [
    ("acousticness", T.DoubleType()),
    ("artists", T.StringType()),
    ("danceability", T.DoubleType()),
    ("duration_ms", T.LongType()),
    ("energy", T.DoubleType()),
    ("explicit", T.IntegerType()),
    ("id", T.StringType()),
    ("instrumentalness", T.DoubleType()),
    ("key", T.IntegerType()),
    ("liveness", T.DoubleType()),
    ("loudness", T.DoubleType()),
    ("mode", T.IntegerType()),
    ("name", T.StringType()),
    ("popularity", T.IntegerType()),
    ("release_date", T.StringType()),
    ("speechiness", T.DoubleType()),
    ("tempo", T.DoubleType()),
    ("valence", T.DoubleType()),
    ("year", T.IntegerType()),
]
TRACK_NAMES = [n for n, _ in TRACK_COLUMNS]
TRACK_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRACK_COLUMNS])

# Genre summary columns in their positional order.
GENRE_COLUMNS = [
    ("genre", T.StringType()),
    ("acousticness", T.DoubleType()),
    ("danceability", T.DoubleType()),
    ("duration_ms", T.DoubleType()),
    ("energy", T.DoubleType()),
    ("instrumentalness", T.DoubleType()),
    ("liveness", T.DoubleType()),
    ("loudness", T.DoubleType()),
    ("speechiness", T.DoubleType()),
    ("tempo", T.DoubleType()),
    ("valence", T.DoubleType()),
    ("popularity", T.DoubleType()),
    ("key", T.IntegerType()),
    ("mode", T.IntegerType()),
]
GENRE_NAMES = [n for n, _ in GENRE_COLUMNS]
GENRE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in GENRE_COLUMNS])

# Raw delivery lines: one row per text line of a delivered file.
LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("delivered_at", T.TimestampType(), True),
    T.StructField("line", T.StringType(), True),
])
LINE_KEY = ["file_name", "line_no", "delivered_at"]

# Audio features offered to the popularity model, in tie-break order.
FEATURE_CANDIDATES = [
    "acousticness", "danceability", "duration_ms", "energy", "instrumentalness",
    "liveness", "loudness", "speechiness", "tempo", "valence",
]
