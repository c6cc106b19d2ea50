"""Typed columns and the catalogue of payload attributes, on made-up records."""

from __future__ import annotations

import datetime as dt

from tessera.operators import stb
from tessera.sources.stb_log import SCHEMA

from .conftest import assert_same_rows, rows_of

START = dt.datetime(2026, 2, 1)
TYPED = ["duration", "channel_number", "channel_type", "power_state", "offer_id", "price", "button_name", "program_id",
         "duration_secs", "frequency", "bad_blocks"]


def log_of(spark, payloads):
    return spark.createDataFrame([("s", "1", code, START, payload, box, "2026020100") for box, code, payload in payloads], SCHEMA)


def nv(*pairs):
    return "<d>" + "".join(f'<nv n="{n}" v="{v}" />' for n, v in pairs) + "</d>"


def test_every_typed_column(spark):
    names = ["Duration", "ChannelNumber", "ChannelType", "PowerState", "OfferId", "Price", "ButtonName", "ProgramId", "DurationSecs", "Frequency", "BadBlocks"]
    log = log_of(spark, [
        ("full", 100, nv(*zip(names, ["24375", "7", "LiveTVMediaChannel", "ON", "A&amp;B", "1.5", "Guide", "EP1", "60", "Once", "3"]))),
        ("odd", 100, nv(*zip(names, [" 7", "N/A", "", " ON", " x", "NaN", "", "ep1", "5.0", "once", "-2"]))),
        ("twice", 102, nv(("Price", "2"), ("Price", ""), ("DurationSecs", "9"), ("DurationSecs", ""), ("OfferId", "a"), ("OfferId", ""), ("Duration", "1"), ("Duration", "2"))),
        ("none", 0, "<d></d>"), ("bad", 0, "gateway error"), ("cut", 0, '<d><nv n="Duration" v="1"')])
    got = {r.device_id: tuple(r[c] for c in TYPED) for r in stb.extract_attributes(log).collect()}
    assert got == {
        "full": (24375, 7, "LiveTVMediaChannel", "ON", "A&B", 1.5, "Guide", "EP1", 60, "Once", 3),
        "odd": (7, None, "", " ON", " x", None, "", "ep1", None, "once", -2),
        "twice": (2, None, None, None, "", 2.0, None, None, 9, None, None),
        "none": (None,) * 11}


def test_catalogue_counts_events_values_and_empty_values(spark):
    log = log_of(spark, [("a", 1, nv(("A", "1"), ("A", ""), ("B", "x"))), ("a", 1, nv(("A", "2"))), ("b", 2, '<d><nv n="A" /></d>'), ("b", 2, "null")])
    assert_same_rows(rows_of(stb.attribute_catalog(log).select("event_code", "name", "n_events", "n_values", "n_empty")),
                     [(1, "A", 2, 3, 1), (1, "B", 1, 1, 0), (2, "A", 1, 1, 1)])
