"""Parsing raw delivery lines: headers, blanks, short rows, bad values.

All lines are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from cadenza.operators import deliveries as D
from cadenza.schemas import LINE_SCHEMA, TRACK_NAMES
from cadenza.sources.delimited import GENRE_LINES, TRACK_LINES, MalformedLinesError

T0 = dt.datetime(2026, 1, 1, 10, 0, 0)
T1 = dt.datetime(2026, 1, 5, 10, 0, 0)
HEADER = "\t".join(TRACK_NAMES)


def tsv(*fields):
    return "\t".join(str(f) for f in fields)


def good(id, popularity="50", artists="['A']", name="Song", danceability="0.5"):
    return tsv("0.1", artists, danceability, "200000", "0.5", "0", id, "0.0", "1", "0.1",
               "-10.0", "1", name, popularity, "2000-01-01", "0.05", "120.0", "0.5", "2000")


@pytest.fixture(scope="module")
def lines(spark):
    rows = [
        # CRLF file with a byte-order mark before the header
        ("f1.tsv", 0, T0, "﻿" + HEADER + "\r"),
        ("f1.tsv", 1, T0, good("a") + "\r"),
        ("f1.tsv", 2, T0, "\r"),                                        # blank
        ("f1.tsv", 3, T0, good("b", popularity="00") + "\r"),           # 00 reads as 0
        ("f1.tsv", 4, T0, good("c", popularity=" 7 ") + "\r"),          # padded number
        ("f1.tsv", 5, T0, good("d", danceability="NaN") + "\r"),        # NaN is a number
        ("f1.tsv", 6, T0, good("e", danceability="0,512") + "\r"),      # bad value
        ("f1.tsv", 7, T0, good("f", popularity="n/a") + "\r"),          # bad value
        ("f1.tsv", 8, T0, tsv("0.1", "['A']", "0.5") + "\r"),           # short row
        ("f1.tsv", 9, T0, good("g") + "\t\r"),                          # 20th empty field
        ("f1.tsv", 10, T0, good("h", name="Tab\tTitle") + "\r"),        # shifts fields: bad value
        ("f1.tsv", 11, T0, good("i", artists="") + "\r"),               # empty artists kept
        ("f1.tsv", 12, T0, good("j", danceability="1e") + "\r"),        # bad value
        ("f1.tsv", 13, T0, good("k", popularity="99999999999") + "\r"),  # int overflow
        # a file whose header is wrong: every non-blank line is bad_header
        ("f2.tsv", 0, T0, "wrong header"),
        ("f2.tsv", 1, T0, good("m")),
        ("f2.tsv", 2, T0, ""),
        # re-delivery of f1's first data line, later
        ("f1.tsv", 0, T1, HEADER),
        ("f1.tsv", 1, T1, good("a")),
    ]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_valid_lines_are_typed(lines):
    got = {(r["file_name"], r["line_no"], r["delivered_at"]): r
           for r in D.read_track_lines(lines).collect()}
    assert sorted(k[1] for k in got) == [1, 1, 3, 4, 5, 9, 11]
    assert got[("f1.tsv", 3, T0)]["popularity"] == 0
    assert got[("f1.tsv", 4, T0)]["popularity"] == 7
    assert got[("f1.tsv", 5, T0)]["danceability"] != got[("f1.tsv", 5, T0)]["danceability"]
    assert got[("f1.tsv", 11, T0)]["artists"] == ""
    assert got[("f1.tsv", 1, T0)]["duration_ms"] == 200000


def test_rejects_have_reasons(lines):
    got = sorted((r["file_name"], r["line_no"], r["reason"])
                 for r in D.track_line_rejects(lines).collect())
    assert got == [("f1.tsv", 6, "bad_value"), ("f1.tsv", 7, "bad_value"),
                   ("f1.tsv", 8, "short_row"), ("f1.tsv", 10, "bad_value"),
                   ("f1.tsv", 12, "bad_value"), ("f1.tsv", 13, "bad_value"),
                   ("f2.tsv", 1, "bad_header")]


def test_landing_keeps_earliest_delivery(lines):
    landed = D.land_track_deliveries(lines).collect()
    keys = sorted((r["file_name"], r["line_no"]) for r in landed)
    assert keys == [("f1.tsv", n) for n in (1, 3, 4, 5, 9, 11)]
    first = [r for r in landed if r["line_no"] == 1][0]
    assert first["delivered_at"] == T0


def test_audit(lines):
    got = {(r["file_name"], r["delivered_at"]): tuple(r)[2:]
           for r in D.delivery_audit(lines).collect()}
    assert got[("f1.tsv", T0)] == (14, 1, 6, 6, True, False)
    assert got[("f2.tsv", T0)] == (3, 1, 0, 1, False, False)
    assert got[("f1.tsv", T1)] == (2, 0, 1, 0, True, True)


def test_strict_read_fails_naming_a_line(spark, lines):
    with pytest.raises(MalformedLinesError, match="f[12].tsv"):
        D.read_track_lines_strict(lines)
    clean = lines.where("file_name = 'f1.tsv' AND line_no IN (0, 1, 2, 3)")
    assert D.read_track_lines_strict(clean).count() == D.read_track_lines(clean).count() == 3


def test_genre_lines_split_quoted_names(spark):
    header = ",".join(GENRE_LINES.names)
    measures = "0.1,0.5,200000.0,0.5,0.0,0.1,-10.0,0.05,120.0,0.5"
    rows = [
        ("g.csv", 0, T0, header + "\r"),
        ("g.csv", 1, T0, f"jazz,{measures},55.0,1,0\r"),
        ("g.csv", 2, T0, f'"x, y",{measures},55.0,1,0\r'),   # quotes are plain text
        ("g.csv", 3, T0, f"blues,{measures}, NaN ,1,0\r"),
        ("g.csv", 4, T0, f"folk,{measures},n/a,1,0\r"),
        ("g.csv", 5, T0, "short,1\r"),
    ]
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    valid = {r["line_no"]: r for r in D.read_genre_lines(lines).collect()}
    assert sorted(valid) == [1, 3]
    rejects = sorted((r["line_no"], r["reason"]) for r in D.genre_line_rejects(lines).collect())
    assert rejects == [(2, "bad_value"), (4, "bad_value"), (5, "short_row")]
