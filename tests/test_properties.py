"""Properties over generated record images (all values are made up here)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from syncweave.operators import lookup as lk
from syncweave.operators import merge as mg
from syncweave.operators.current import current_images
from syncweave.spec import CRM_ACCOUNT_SCHEMA, LOOKUP_SCHEMA, ORGANISATION
from tests.compare import spark_rows

UTC = dt.timezone.utc
T0 = dt.datetime(2023, 1, 1, tzinfo=UTC)

times = st.integers(min_value=0, max_value=40).map(lambda d: T0 + dt.timedelta(days=d))
keys = st.one_of(st.none(), st.sampled_from(["", "7", " 7 ", "08", "x", "12"]))
names = st.one_of(st.none(), st.sampled_from(["a", "b", "A", "ä", "a "]))
images = st.lists(
    st.tuples(st.sampled_from(["001A", "001B", "001C", "001D"]), names, keys, times, st.integers(0, 3)),
    min_size=0,
    max_size=30,
)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, rows):
    # SystemModstamp is never before LastModifiedDate.
    data = [(i, n if n is not None else "n", k, t, t + dt.timedelta(hours=h)) for i, n, k, t, h in rows]
    return spark.createDataFrame(data, CRM_ACCOUNT_SCHEMA)


@SETTINGS
@given(rows=images, parts=st.integers(1, 5))
def test_current_images_do_not_depend_on_partitioning(spark, rows, parts):
    df = _frame(spark, rows)
    assert spark_rows(current_images(df, ORGANISATION)) == spark_rows(current_images(df.repartition(parts), ORGANISATION))


@SETTINGS
@given(rows=images, cut=st.integers(1, 39))
def test_consecutive_windows_partition_the_changes(spark, rows, cut):
    df = _frame(spark, rows)
    lo, mid, hi = T0, T0 + dt.timedelta(days=cut), T0 + dt.timedelta(days=41)
    first = {r.Id for r in current_images(df, ORGANISATION, changed_since=lo, changed_until=mid).collect()}
    second = {r.Id for r in current_images(df, ORGANISATION, changed_since=mid, changed_until=hi).collect()}
    whole = {r.Id for r in current_images(df, ORGANISATION, changed_since=lo, changed_until=hi).collect()}
    assert first.isdisjoint(second) and first | second == whole


@SETTINGS
@given(rows=images)
def test_latest_per_key_is_idempotent(spark, rows):
    lookup = spark.createDataFrame([(k, i, "organisation", t) for i, _, k, t, _ in rows], LOOKUP_SCHEMA)
    once = lk.latest_per_key(lk.stage_lookup(lookup)).select("id", "salesforce_id", "model", "lastmodifieddate")
    twice = lk.latest_per_key(lk.stage_lookup(once)).select("id", "salesforce_id", "model", "lastmodifieddate")
    assert spark_rows(once) == spark_rows(twice)


@SETTINGS
@given(rows=images)
def test_key_update_keeps_the_target_rows_and_applies_twice_alike(spark, rows):
    changes = spark.createDataFrame([(i, k, t) for i, _, k, t, _ in rows], "salesforce_id string, id string, lastmodifieddate timestamp")
    target = spark.createDataFrame([(n, f"t{n}", None) for n in range(0, 15)], "id bigint, name string, salesforce_id string")
    winners = mg.winners_by_integer_key(changes)
    once = mg.update_by_key(target, winners, {"id": "key_value"}, {"salesforce_id": "salesforce_id"}).drop("matched")
    twice = mg.update_by_key(once, winners, {"id": "key_value"}, {"salesforce_id": "salesforce_id"}).drop("matched")
    assert sorted(r.id for r in once.collect()) == list(range(15))
    assert spark_rows(once) == spark_rows(twice)
