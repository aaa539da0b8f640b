"""Target audit, producer rollback and schema profile on histories worked out by hand, and against their SQL."""

from __future__ import annotations

import json

import pytest
from helpers import START_MS, assert_same_rows, data_folder, envelope, image, instant, topic_rows, write_tables

from tidemark.plans import repairs, schema_profile


def _stored(user_id, name, second, country="US", domain=None, corporate=False, deleted=False):
    named = {"US": "United States", "DE": "Germany"}.get(country)
    return (user_id, name, None, domain, country, named, corporate, deleted, instant(START_MS + 1000 * second))


def test_audit_of_made_up_users(spark):
    def change(user_id, name, second):
        return envelope("u", START_MS + 1000 * second, after=image(user_id, name, None, "US"))

    archived = [(seq, "u", None, (user, name, None, "US"), START_MS + 1000 * second)
                for seq, (user, name, second) in enumerate([(1, "old", 1), (4, "archive", 5), (6, "only archived", 2), (1, "old", 1)])]
    folder = write_tables(
        spark, archive=archived,
        topic=topic_rows([change(1, "Ann", 10), change(1, "pending", 50), change(2, "Bob", 10), change(3, "later", 90), change(4, "topic", 5),
                          change(5, "new", 1), "{broken", change(7, "exact", 3)]),
        users=[_stored(1, "Ann", 10), _stored(2, "Rob", 20, corporate=None), _stored(3, "Cid", 30), _stored(4, "topic", 5), _stored(7, "exact", 3, "DE"),
               _stored(8, "nobody's", 3)])
    got = {r["user_id"]: (r["status"], r["differing"], r["expected_at"]) for r in repairs.target_audit(spark, folder).collect()}
    at = {s: instant(START_MS + 1000 * s).replace(tzinfo=None) for s in (3, 5, 10)}
    assert got == {
        1: ("equal", [], at[10]), 2: ("different", ["name", "is_corporate", "updated_at"], at[10]), 3: ("untraced", [], None),
        4: ("equal", [], at[5]), 5: ("missing", [], None), 6: ("missing", [], None), 7: ("different", ["country_code", "country_name"], at[3]),
        8: ("untraced", [], None)}


@pytest.mark.parametrize("job,sql", [(repairs.target_audit, repairs.TARGET_AUDIT_SQL), (repairs.producer_rollback, repairs.PRODUCER_ROLLBACK_SQL)])
def test_repairs_equal_their_sql(spark, job, sql):
    folder = data_folder("odd")
    assert_same_rows(job(spark, folder), folder, sql)


def test_field_types_of_made_up_messages(spark):
    # Messages made up for this test, with escaped names, very large numbers and nested values.
    texts = ['{"a/b":{"~":1.0,"c":[{"d":1}]},"n":' + "9" * 400 + "}", '{"n":1e2,"\\u0061/b":null,"s":"5","t":true,"":{}}', '{"n":-0}', "[1]", "{bad", "{}"]
    rows = topic_rows(texts)
    folder = write_tables(spark, topic=[*rows, rows[0], rows[2]])
    got = {(r["path"], r["json_type"]): (r["messages"], r["first_offset"] - 100, r["last_offset"] - 100)
           for r in schema_profile.topic_schema_profile(spark, folder).collect()}
    assert got == {("/a~1b", "object"): (1, 0, 0), ("/a~1b/~0", "decimal"): (1, 0, 0), ("/a~1b/c", "array"): (1, 0, 0), ("/n", "integer"): (2, 0, 2),
                   ("/n", "decimal"): (1, 1, 1), ("/a~1b", "null"): (1, 1, 1), ("/s", "string"): (1, 1, 1), ("/t", "boolean"): (1, 1, 1), ("/", "object"): (1, 1, 1)}
    deep = json.loads('{"x":' * 60 + "1" + "}" * 60)
    assert ("/x" * 60, "integer") in schema_profile.field_types(json.dumps(deep))
