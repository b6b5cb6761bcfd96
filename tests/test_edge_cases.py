"""Edge cases on small frames built here; every value is made up for the test."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from syncweave.functions.keys import integer_key, key_problem
from syncweave.functions.timefmt import epoch_text, iso_is_valid, iso_text, parse_iso
from syncweave.operators import audit
from syncweave.operators import change_set as cs
from syncweave.operators import lookup as lk
from syncweave.operators import merge as mg
from syncweave.operators import relations as rel
from syncweave.operators.current import current_images
from syncweave.sources.files import read_csv, write_csv
from syncweave.spec import CRM_ACCOUNT_SCHEMA, CRM_DOMAIN_SCHEMA, DOMAIN, LOOKUP_SCHEMA, ORGANISATION

UTC = dt.timezone.utc
SINCE = dt.datetime(2023, 1, 1, 0, 0, 1, tzinfo=UTC)
UNTIL = dt.datetime(2023, 3, 1, 0, 0, 1, tzinfo=UTC)


def naive(t: dt.datetime) -> dt.datetime:
    return t.astimezone(UTC).replace(tzinfo=None)


def accounts(spark, rows):
    return spark.createDataFrame(rows, CRM_ACCOUNT_SCHEMA)


def test_window_bounds_exclude_since_and_include_until(spark):
    tick = dt.timedelta(microseconds=1)
    rows = [
        ("001A", "a", "1", SINCE, SINCE),
        ("001B", "b", "2", SINCE + tick, SINCE + tick),
        ("001C", "c", "3", UNTIL, UNTIL),
        ("001D", "d", "4", UNTIL + tick, UNTIL + tick),
    ]
    got = current_images(accounts(spark, rows), ORGANISATION, changed_since=SINCE, changed_until=UNTIL)
    assert sorted(r.Id for r in got.collect()) == ["001B", "001C"]


def test_current_image_ranks_time_then_visibility_then_key_then_name(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=UTC)
    later = t + dt.timedelta(seconds=1)
    rows = [
        ("001A", "old", "1", t, t),
        ("001A", "newer", "1", later, later),
        ("001A", "newer but seen first", None, later, later),
        ("001B", "x", "5", t, t),
        ("001B", "x", "5", t, t),
        ("001B", "y", "5", t, t),
    ]
    got = {r.Id: r for r in current_images(accounts(spark, rows), ORGANISATION, count_images=True).collect()}
    assert got["001A"].Name == "newer" and got["001A"].images == 3
    assert got["001B"].Name == "y" and got["001B"].images == 2


def test_renames_apply_at_once(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=UTC)
    cur = current_images(accounts(spark, [("A", "n", "7", t, t)]), ORGANISATION)
    row = cs.normalise(cur, ORGANISATION).collect()[0]
    assert (row.salesforce_id, row.id, row.model) == ("A", "7", "organisation")
    assert cs.normalise(cur, ORGANISATION).columns == ["salesforce_id", "name", "id", "model", "lastmodifieddate"]


def test_empty_change_set_keeps_schema_and_counts_zero(spark):
    empty = cs.normalise(current_images(accounts(spark, []), ORGANISATION), ORGANISATION)
    assert empty.columns == ["salesforce_id", "name", "id", "model", "lastmodifieddate"]
    counts = audit.run_counts({"organisation": empty}, F.lit("0")).collect()
    assert [(r.entity, r.records) for r in counts] == [("organisation", 0)]


def test_integer_keys(spark):
    df = spark.createDataFrame(
        [("7",), ("",), (None,), ("x",), (" 42 ",), ("000000000042",), ("42.0",), ("99999999999999999999",), ("5\n",)],
        "k string",
    )
    got = [(r.k, r.v, r.p) for r in df.select("k", integer_key("k").alias("v"), key_problem("k").alias("p")).collect()]
    assert got == [
        ("7", 7, None),
        ("", None, "missing"),
        (None, None, "missing"),
        ("x", None, "bad_key"),
        (" 42 ", 42, None),
        ("000000000042", 42, None),
        ("42.0", None, "bad_key"),
        ("99999999999999999999", None, "bad_key"),
        ("5\n", None, "bad_key"),
    ]


def test_update_by_key_overwrites_with_null_and_never_inserts(spark):
    target = spark.createDataFrame([(1, "a", "OLD"), (2, "b", "KEEP"), (3, "c", None)], "id bigint, name string, salesforce_id string")
    changes = spark.createDataFrame([(1, None), (3, "NEW"), (9, "LOST")], "key_value bigint, salesforce_id string")
    got = {r.id: (r.salesforce_id, r.matched) for r in mg.update_by_key(target, changes, {"id": "key_value"}, {"salesforce_id": "salesforce_id"}).collect()}
    assert got == {1: (None, True), 2: ("KEEP", False), 3: ("NEW", True)}


def test_latest_per_key_prefers_later_then_greater_id(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = [
        ("7", "001A", "organisation", t),
        ("7", "001B", "organisation", t + dt.timedelta(seconds=1)),
        ("8", "001C", "organisation", t),
        ("8", "001D", "organisation", t),
        (" 8 ", "001E", "organisation", t),
    ]
    got = {(r.model, r.id): (r.salesforce_id, r.candidates) for r in lk.latest_per_key(spark.createDataFrame(rows, LOOKUP_SCHEMA)).collect()}
    assert got == {("organisation", "7"): ("001B", 2), ("organisation", "8"): ("001D", 2), ("organisation", " 8 "): ("001E", 1)}


def test_composite_key_with_one_null_part_neither_updates_nor_inserts(spark):
    target = spark.createDataFrame([(1, "x", "OLD")], "a bigint, b string, salesforce_id string")
    changes = spark.createDataFrame([(1, None, "NEW")], "a bigint, b string, salesforce_id string")
    updated = mg.update_by_key(target, changes, {"a": "a", "b": "b"}, {"salesforce_id": "salesforce_id"}).collect()
    assert [(r.salesforce_id, r.matched) for r in updated] == [("OLD", False)]
    assert mg.insert_unkeyed(target, changes, ("a", "b"), ("salesforce_id",)).count() == 0


def test_unkeyed_rows_are_inserted_once(spark):
    target = spark.createDataFrame([(1, "a", "001X")], "id bigint, name string, salesforce_id string")
    changes = spark.createDataFrame([("001X", None), ("001Y", ""), ("001Z", "5")], "salesforce_id string, id string")
    rows = mg.insert_unkeyed(target, changes, ("id",), ("salesforce_id",)).collect()
    assert [(r.id, r.salesforce_id) for r in rows] == [(None, "001Y")]


def test_dangling_key_is_reported_not_inserted(spark):
    target = spark.createDataFrame([(1, "a", None)], "id bigint, name string, salesforce_id string")
    changes = spark.createDataFrame([("001A", "1"), ("001B", "2"), ("001C", "x")], "salesforce_id string, id string")
    assert [r.salesforce_id for r in rel.find_dangling_keys(changes, target).collect()] == ["001B"]


def _typed(spark, rows, types):
    lookup = spark.createDataFrame(rows, LOOKUP_SCHEMA)
    return lk.resolve_content_type(lk.latest_per_key(lk.stage_lookup(lookup)), types)


def test_xref_row_with_id_zero_is_updated_not_inserted(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=UTC)
    types = spark.createDataFrame([(7, "organisations", "organisation")], "id int, app_label string, model string")
    xref = spark.createDataFrame([(0, "5", 7, "OLD", None)], "id bigint, object_id string, content_type_id int, salesforce_id string, batch string")
    typed = _typed(spark, [("5", "001A", "organisation", t)], types)
    got = [(r.id, r.action, r.salesforce_id) for r in mg.xref_upsert(typed, xref).collect()]
    assert got == [(0, "update", "001A")]
    assert [r.sso_id for r in mg.match_existing(typed, xref).collect()] == [0]


def test_unknown_model_is_rejected_and_fails_reconciliation(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=UTC)
    types = spark.createDataFrame([(7, "organisations", "organisation")], "id int, app_label string, model string")
    xref = spark.createDataFrame([], "id bigint, object_id string, content_type_id int, salesforce_id string, batch string")
    rows = [("5", "001A", "organisation", t), ("6", "a0D1", "domain", t)]
    lookup = spark.createDataFrame(rows, LOOKUP_SCHEMA)
    rejects = {(r.salesforce_id, r.reason) for r in lk.lookup_rejects(lookup, types).collect()}
    assert rejects == {("a0D1", "unknown_model")}
    typed = _typed(spark, rows, types)
    assert {r.model: r.content_type_id for r in typed.collect()} == {"organisation": 7, "domain": 0}
    checks = {r.check_name: r.ok for r in audit.reconcile_counts(
        lk.keyed_lookup(lookup), lk.resolve_content_type(lk.stage_lookup(lookup), types), mg.match_existing(typed, xref)
    ).collect()}
    assert checks == {"staged": True, "content_typed": False, "updated": True, "inserted": False}


def test_duplicate_content_type_model_fails_the_job(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=UTC)
    types = spark.createDataFrame([(7, "a", "organisation"), (8, "b", "organisation")], "id int, app_label string, model string")
    with pytest.raises(Exception, match="duplicate content type model"):
        _typed(spark, [("5", "001A", "organisation", t)], types).collect()


def test_null_owner_is_kept_and_does_not_hide_orphans(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=UTC)
    acc = current_images(accounts(spark, [("001A", "a", "1", t, t), ("001B", "b", "2", t, t)]), ORGANISATION)
    doms = spark.createDataFrame(
        [("a0D1", "x.test", None, None, None, None, "1", t, t), ("a0D2", "y.test", "001A", None, None, ("001A", "a"), "2", t, t)],
        CRM_DOMAIN_SCHEMA,
    )
    dom = current_images(doms, DOMAIN)
    parents = {r.salesforce_id: r.organisation__r_id for r in rel.attach_parent(dom, acc).collect()}
    assert parents == {"a0D1": None, "a0D2": "001A"}
    assert [r.Id for r in rel.find_orphans(acc, dom).collect()] == ["001B"]


def test_csv_round_trip_keeps_awkward_text(spark, scratch_dir):
    t = dt.datetime(2024, 1, 1, 0, 0, 0, 123456, tzinfo=UTC)
    names = ['Comma, "quoted"\nnext line', "  padded  double  ", "Ŵelsh Ȳ", "x" * 255, ""]
    rows = [(f"001{i}", n, None if i == 0 else str(i), "organisation", t) for i, n in enumerate(names)]
    schema = cs.change_set_schema(ORGANISATION)
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(scratch_dir, "landing")
    write_csv(df.repartition(3), path)
    back = read_csv(spark, path, schema)
    assert sorted(map(tuple, back.collect())) == sorted((a, b, c, d, naive(e)) for a, b, c, d, e in rows)


def test_time_texts_are_exact(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 0, 0, 0, 500000, tzinfo=UTC),), (dt.datetime(2024, 1, 1, tzinfo=UTC),)], "t timestamp"
    )
    got = [(r.i, r.e) for r in df.select(iso_text("t").alias("i"), epoch_text("t").alias("e")).collect()]
    assert got == [
        ("2024-01-01T00:00:00.500000+00:00", "1704067200.500000"),
        ("2024-01-01T00:00:00.000000+00:00", "1704067200.000000"),
    ]


def test_checkpoint_text_forms(spark):
    texts = ["2024-10-01T00:00:00Z", "2024-10-01T00:00:00.000000+00:00", "2024-10-01T02:00:00+02:00", "2024-10-01T00:00:00", "soon"]
    df = spark.createDataFrame([(x,) for x in texts], "s string")
    got = [(r.p, r.v) for r in df.select(parse_iso("s").alias("p"), iso_is_valid("s").alias("v")).collect()]
    start = dt.datetime(2024, 10, 1)
    assert got == [(start, True), (start, True), (start, True), (None, False), (None, False)]


def test_dense_ids_follow_order_across_partitions(spark):
    rows = spark.createDataFrame([(i % 3, f"{i:04d}") for i in range(500)], "content_type_id int, object_id string").repartition(7)
    got = mg.assign_dense_ids(rows, ["content_type_id", "object_id"], 100).collect()
    ordered = sorted(got, key=lambda r: (r.content_type_id, r.object_id))
    assert [r.id for r in ordered] == list(range(101, 601))


def test_skew_aware_join_equals_the_plain_join(spark):
    from syncweave.operators.joins import hot_keys, skew_aware_join

    keys = ["HOT"] * 300 + [f"k{i}" for i in range(100)] + [None] * 20 + ["MISSING"] * 5
    big = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "n int, owner string").repartition(4)
    small = spark.createDataFrame([("HOT", "hot name")] + [(f"k{i}", f"n{i}") for i in range(100)], "oid string, oname string")
    assert set(hot_keys(big, "owner")) == {"HOT", "MISSING"}
    for how in ("left", "inner", "left_anti"):
        plain = big.join(small, big.owner == small.oid, how)
        split = skew_aware_join(big, small, "owner", "oid", how)
        assert sorted(map(tuple, split.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
