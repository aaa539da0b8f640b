"""Decoding, routing, flattening and the email and time columns on hand-built rows."""

from __future__ import annotations

import json

import pytest
from helpers import data_folder, envelope, image, topic_rows, write_tables
from pyspark.sql import functions as F

from tidemark.functions.email import email_domain, is_listed
from tidemark.functions.time import event_instant, format_epoch_millis, iso_weekday
from tidemark.operators.envelope import decode, flatten, literal_invalid_filter, route
from tidemark.plans import topic_reports
from tidemark.schemas import CORPORATE_DOMAINS
from tidemark.sources.event_files import array_elements, scan_envelopes, unparsable_files

GOOD = envelope("u", 1000, after=image(1, "A", "a@x.test", "US"))

# (message text, rejection reason, selected by the literal filter)
ROUTING_CASES = [
    (None, "malformed", None),
    ("", "malformed", None),
    ("null", "malformed", None),
    ("42", "malformed", None),
    ("[1,2]", "malformed", None),
    ("﻿" + GOOD, "malformed", None),
    (GOOD[:-5], "malformed", None),
    ('{"op":"u",}', "malformed", None),
    ("{op:u}", "malformed", None),
    ("{}", "missing_op", True),
    (json.dumps({"timestamp_ms": 5, "after": image(1)}), "missing_op", False),
    (json.dumps({"op": None, "timestamp_ms": 5, "after": image(1)}), "missing_op", False),
    (envelope("r", 5, after=image(1)), "unknown_op", True),
    (envelope("C", 5, after=image(1)), "unknown_op", True),
    (envelope(" u", 5, after=image(1)), "unknown_op", True),
    (json.dumps({"op": "u", "after": image(1)}), "missing_ts", True),
    (json.dumps({"op": "u", "after": image(1), "timestamp_ms": "1772"}), "missing_ts", True),
    (envelope("u", 2**63 - 1, after=image(1)), "ts_out_of_range", False),
    (envelope("u", -62200000000000, after=image(1)), "ts_out_of_range", False),
    (envelope("d", 5, after=image(1)), "missing_key", False),
    (envelope("c", 5, before=image(1)), "missing_key", False),
    (json.dumps({"op": "u", "timestamp_ms": 5, "after": {"user_id": "1"}}), "missing_key", False),
    (json.dumps({"op": "u", "timestamp_ms": 5, "after": None}), "missing_key", False),
    (envelope("u", 5, after=image(1), source={"db": "app"}), None, False),
    ("  " + GOOD + "\n", None, False),
]


@pytest.fixture(scope="module")
def routed(spark):
    rows = [(i, v) for i, (v, _, _) in enumerate(ROUTING_CASES)]
    df = spark.createDataFrame(rows, "msg_offset long, value string")
    return {r["msg_offset"]: r for r in route(decode(df)).collect()}


@pytest.mark.parametrize("i", range(len(ROUTING_CASES)))
def test_first_reason(routed, i):
    assert routed[i]["reason"] == ROUTING_CASES[i][1]


def test_literal_filter_uses_three_valued_logic(spark):
    rows = [(i, v) for i, (v, _, selected) in enumerate(ROUTING_CASES) if selected is not None]
    df = decode(spark.createDataFrame(rows, "msg_offset long, value string"))
    picked = {r["msg_offset"] for r in literal_invalid_filter(df.filter(~F.col("is_malformed"))).collect()}
    want = {i for i, (_, _, selected) in enumerate(ROUTING_CASES) if selected}
    assert picked == want


def test_decode_keeps_exact_text_and_partial_images(spark):
    # Made-up profile rows with padding, combining accents and an absent field.
    value = json.dumps({"op": "c", "after": {"user_id": 7, "name": " Amélie  ", "email": None},
                        "timestamp_ms": 1234}, ensure_ascii=False)
    row = decode(spark.createDataFrame([(1, value)], "msg_offset long, value string")).first()
    assert row["after"]["name"] == " Amélie  "
    assert row["after"]["country_code"] is None and row["before"] is None
    assert row["is_malformed"] is False


def test_flatten_never_falls_back_to_other_image(spark):
    rows = [(1, envelope("d", 5, after=image(1, "x"))), (2, envelope(None, 5, before=image(2, "b"), after=image(3, "a"))),
            (3, envelope("x", 5, before=image(4, "b")))]
    flat = {r["msg_offset"]: r for r in flatten(decode(spark.createDataFrame(rows, "msg_offset long, value string")),
                                                keep=("msg_offset",)).collect()}
    assert flat[1]["user_id"] is None and flat[1]["is_deleted"] is True
    assert flat[2]["user_id"] == 3 and flat[2]["is_deleted"] is None
    assert flat[3]["user_id"] is None and flat[3]["is_deleted"] is False


EMAIL_CASES = [
    ("a@company.com", "company.com", True),
    ("a@Company.com", "Company.com", False),
    ("a@mail.company.com", "mail.company.com", False),
    ("a@b@company.com", "b@company.com", False),
    ("company.com", "company.com", True),
    ("a@", "", False),
    (" a@x.test ", "x.test ", False),
    (None, None, False),
]


def test_email_domain_and_corporate_flag(spark):
    df = spark.createDataFrame([(e,) for e, _, _ in EMAIL_CASES], "email string")
    out = df.select(email_domain("email").alias("d"))
    out = out.select("d", is_listed("d", CORPORATE_DOMAINS).alias("c")).collect()
    assert [(r["d"], r["c"]) for r in out] == [(d, c) for _, d, c in EMAIL_CASES]


def test_time_columns(spark):
    df = spark.createDataFrame([(1739232000000,), (1739232000123,), (-1,), (2**63 - 1,), (None,)], "ms long")
    out = df.select(format_epoch_millis("ms").alias("t"), event_instant("ms").alias("ts")).collect()
    assert out[0]["t"] == "2025-02-11 00:00:00"
    assert out[1]["t"] == "2025-02-11 00:00:00.123000"
    assert out[2]["t"] == "1969-12-31 23:59:59.999000"
    assert out[3]["ts"] is None and out[4]["ts"] is None
    days = spark.createDataFrame([(1739232000000,)], "ms long").select(
        iso_weekday(F.timestamp_millis("ms")).alias("d")).first()
    assert days["d"] == 2  # 2025-02-11 is a Tuesday


def test_sample_timestamps_format(spark):
    folder = write_tables(spark, topic=topic_rows([envelope("c", ms, after=image(1)) for ms in (
        951782399000, 951782400500, 0)]))
    texts = sorted(r["text"] for r in topic_reports.format_event_times(spark, folder).collect())
    assert texts == ["1970-01-01 00:00:00", "2000-02-28 23:59:59", "2000-02-29 00:00:00.500000"]


def test_publish_roundtrip_decodes_back(spark):
    # Made-up envelopes with Unicode, padding and NULL fields.
    values = [envelope("u", 5, after=image(1, " Zoë ", None, "us")), envelope("d", 6, before=image(2, "李 雷")),
              json.dumps({"op": "c", "after": {"user_id": 3}, "timestamp_ms": 7, "extra": 1})]
    folder = write_tables(spark, topic=topic_rows(values))
    encoded = topic_reports.publish_roundtrip(spark, folder)
    again = decode(encoded.select("msg_offset", F.col("encoded").alias("value")))
    original = decode(topic_reports.distinct_messages(spark, folder, ("msg_offset", "value")))
    cols = ["msg_offset", "op", "before", "after", "timestamp_ms"]
    assert sorted(again.select(*cols).collect()) == sorted(original.select(*cols).collect())


def test_batch_routing_splits_rejects_and_valid_events(spark):
    folder = data_folder("odd")
    out = write_tables(spark)  # an empty folder to write into
    dead, valid = topic_reports.route_batch(spark, folder, f"{out}/routed")
    reasons = {r["msg_offset"]: r["reason"] for r in topic_reports.route_events(spark, folder).collect()}
    assert {r["msg_offset"] for r in dead.collect()} == {k for k, v in reasons.items() if v}
    assert {r["msg_offset"] for r in valid.collect()} == {k for k, v in reasons.items() if not v}
    for r in dead.filter(F.col("reason") != "malformed").collect():
        assert set(json.loads(r["raw"])) == {"op", "before", "after", "timestamp_ms"}


def test_wrongly_typed_op_and_trailing_text(spark):
    # Made-up messages: JSON numbers, booleans and objects where strings belong, and text after the object.
    rows = [
        (1, '{"op":5,"timestamp_ms":7,"after":{"user_id":1}}'),
        (2, '{"op":"u","timestamp_ms":7,"after":{"user_id":1,"name":true,"email":12,"country_code":{"a":1}}}'),
        (3, '{"op":"u","timestamp_ms":7,"after":{"user_id":1,"name":"5","email":"-x@y","country_code":"true"}}'),
        (4, '{"op":"u","timestamp_ms":7,"after":{"user_id":1}} trailing'),
        (5, '{"op":"u","timestamp_ms":7,"after":{"user_id":1}}\n\t '),
    ]
    out = {r["msg_offset"]: r for r in route(decode(spark.createDataFrame(rows, "msg_offset long, value string")))
           .collect()}
    assert out[1]["op"] is None and out[1]["reason"] == "missing_op"
    assert tuple(out[2]["after"])[1:] == (None, None, None)
    assert tuple(out[3]["after"])[1:] == ("5", "-x@y", "true")
    assert out[4]["reason"] == "malformed"
    assert out[5]["reason"] is None


def test_text_that_is_no_single_json_object_is_malformed(spark):
    # Deliberately broken messages, made up for this test.
    whole = '{"op":"u","timestamp_ms":7,"after":{"user_id":1}}'
    broken = [whole + whole, whole + "}", whole + " x}", whole.replace('"', "'"), whole.replace("7", "NaN"), whole + "//}",
              "[" + whole + "]", "", " ", "null", "5", '"text"', "\ufeff" + whole, whole[:-1],
              whole + ',"x":1', whole + ',"m":{"op":"d","timestamp_ms":8,"before":{"user_id":1}}', whole + ',"e":2', whole + ',"e":1}x',
              whole + "," + whole, whole + "],[" + whole, whole + ',"x":[1']
    rows = [(i, v) for i, v in enumerate([whole, f" {whole}\n", *broken])]
    out = {r["msg_offset"]: r for r in decode(spark.createDataFrame(rows, "msg_offset long, value string")).collect()}
    assert [i for i in out if not out[i]["is_malformed"]] == [0, 1]


def test_file_elements_keep_their_text(spark):
    # Made-up elements that a parser may alter: repeated names, very large numbers, zeros at the end.
    elements = ['{"op":"c","op":"u","n":1}', '{"n":' + "9" * 5000 + "}", "1e400", "12.50", '{"a" : "\\u00e9"}', "[1, 2]"]
    bodies = [" [" + " ,\n".join(elements) + "]\n", '[1],"x":[2]', "[1],[2]", "[1,]", "[,1]", "[1 2]", "[NaN]", "[", "[1", "{}", None, "[ ]"]
    files = spark.createDataFrame([(str(i), body) for i, body in enumerate(bodies)], "file_path string, body string")
    rows = array_elements(files).orderBy("position").collect()
    assert [(r["file_path"], r["position"], r["value"]) for r in rows] == [("0", i, e) for i, e in enumerate(elements)]
    assert {int(r["file_path"]) for r in unparsable_files(files).collect()} == set(range(1, 11))


def test_file_elements_keep_their_json_type(spark):
    # A made-up export with elements of every JSON type, and bodies with text after the array.
    event = '{"op":"c","after":{"user_id":1},"timestamp_ms":5}'
    quoted = json.dumps(event)
    files = spark.createDataFrame([("a", f'["x", null, 5, {event}, {quoted}]'), ("b", f"[{event}] trailing"),
                                   ("c", f"[{event}][{event}]"), ("d", "['x']"), ("e", "[]")], "file_path string, body string")
    found = {r["position"]: r["value"] for r in array_elements(files).collect()}
    assert [json.loads(found[i]) for i in range(5)] == ["x", None, 5, json.loads(event), event]
    assert {r["file_path"] for r in unparsable_files(files).collect()} == {"b", "c", "d"}
    ops = {r["position"]: r["op"] for r in scan_envelopes(files).collect()}
    assert ops == {0: None, 1: None, 2: None, 3: "c", 4: None}
