"""Streaming jobs: extract, xref sync and target updates from CRM change streams."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from syncweave.functions.keys import has_text_key, integer_key
from syncweave.jobs import sqlparts as q
from syncweave.jobs.params import as_utc
from syncweave.operators import lookup as lk
from syncweave.operators import merge as mg
from syncweave.session import ensure_utc, new_workspace
from syncweave.sources.local import local_rows
from syncweave.sources.store import RunStore
from syncweave.sources.tables import read_table
from syncweave.spec import DOMAIN, FULL_REFRESH_SINCE, ORGANISATION
from syncweave.streaming import sync as st

LOOKUP_STATE_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("lastmodifieddate", T.TimestampType()),
        T.StructField("salesforce_id", T.StringType()),
    ]
)

KEY_STATE_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("key_value", T.LongType()),
        T.StructField("lastmodifieddate", T.TimestampType()),
        T.StructField("salesforce_id", T.StringType()),
    ]
)


def _stream_setup(spark: SparkSession, purpose: str, store_root: str | None) -> tuple[RunStore, str]:
    ensure_utc(spark)
    root = store_root or new_workspace(spark, purpose)
    return RunStore(spark, root), root + "/stream-checkpoint"


def streaming_extract(
    spark: SparkSession,
    folder: str,
    since: dt.datetime | str = FULL_REFRESH_SINCE,
    store_root: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Land every change row of both CRM streams exactly once, one committed
    folder per micro-batch with its statistics; return all landed rows."""
    store, checkpoint = _stream_setup(spark, "stream-extract", store_root)
    stream = st.crm_change_stream(spark, folder, as_utc(since), max_files_per_trigger=max_files_per_trigger)
    st.run_stream(stream, st.BatchCommitter(store, ["changes"], st.land_batch, "stream-extract"), checkpoint)
    return st.landed_changes(spark, store)


STREAMING_EXTRACT_SQL = f"""
SELECT 'organisation' AS model, Id AS salesforce_id, Name AS name, external_id__c AS id,
       {q.utc('LastModifiedDate')} AS lastmodifieddate
FROM crm_account WHERE LastModifiedDate > {q.SINCE}
UNION ALL
SELECT 'domain', Id, Name, external_id__c, {q.utc('LastModifiedDate')} FROM crm_domain WHERE LastModifiedDate > {q.SINCE}
"""


def _lookup_rows(batch: DataFrame) -> DataFrame:
    """Change rows as lookup rows: keyed, within the declared lengths."""
    return batch.where(has_text_key("id") & ~lk.too_long()).select("model", "id", "lastmodifieddate", "salesforce_id")


def _compact_lookup(store: RunStore) -> None:
    st.compact_deltas(store, "lookup_delta", LOOKUP_STATE_SCHEMA, ["model", "id"], ["lastmodifieddate", "salesforce_id"])


def _compact_keys(store: RunStore) -> None:
    st.compact_deltas(store, "key_delta", KEY_STATE_SCHEMA, ["model", "key_value"], ["lastmodifieddate", "salesforce_id"])


def _compact_both(store: RunStore) -> None:
    _compact_lookup(store)
    _compact_keys(store)


class _XrefSync:
    """Per batch: the winning lookup row per (model, id) among its rows, and
    the winning change per integer key for the organisation and domain
    targets, which follow the same latest-wins rule."""

    def __call__(self, batch: DataFrame, batch_id: int, store: RunStore, run_id: str) -> None:
        delta = st.fold_latest(None, _lookup_rows(batch), ["model", "id"], ["lastmodifieddate", "salesforce_id"], [])
        store.write_table("lookup_delta", run_id, delta)
        _TargetSync()(batch, batch_id, store, run_id)


def synced_xref(spark: SparkSession, store: RunStore, base_xref: DataFrame, content_types: DataFrame) -> DataFrame:
    """The xref the committed batches imply: every delta folded (latest wins),
    typed, and merged into the base xref, rows marked update, insert or keep."""
    deltas = st.committed_deltas(store, "lookup_delta", LOOKUP_STATE_SCHEMA)
    rows = deltas if deltas is not None else local_rows(spark, [], LOOKUP_STATE_SCHEMA)
    state = st.fold_latest(None, rows, ["model", "id"], ["lastmodifieddate", "salesforce_id"], [])
    typed = lk.resolve_content_type(state, content_types)
    return mg.xref_upsert(typed.where(F.col("type_found")), base_xref, content_types)


def streaming_sync(
    spark: SparkSession,
    folder: str,
    since: dt.datetime | str = FULL_REFRESH_SINCE,
    store_root: str | None = None,
    max_files_per_trigger: int | None = None,
    compact_every: int = 50,
) -> DataFrame:
    """Keep the xref current from both CRM streams: each micro-batch commits
    its lookup winners (and its target-key winners) once, and the latest
    change per (model, id) wins whatever the arrival order.  Returns the xref
    the committed batches imply; ``synced_targets`` reads the targets from
    the same store."""
    store, checkpoint = _stream_setup(spark, "stream-sync", store_root)
    stream = st.crm_change_stream(spark, folder, as_utc(since), max_files_per_trigger=max_files_per_trigger)
    committer = st.BatchCommitter(
        store, ["lookup_delta", "key_delta"], _XrefSync(), "stream-sync", compact=_compact_both, compact_every=compact_every
    )
    st.run_stream(stream, committer, checkpoint)
    return synced_xref(spark, store, read_table(spark, folder, "app_xref"), read_table(spark, folder, "app_content_type"))


STREAMING_SYNC_SQL = f"""
WITH
lk AS (
  SELECT external_id__c AS id, Id AS salesforce_id, 'organisation' AS model, LastModifiedDate AS lastmodifieddate
  FROM crm_account WHERE LastModifiedDate > {q.SINCE}
  UNION ALL
  SELECT external_id__c, Id, 'domain', LastModifiedDate FROM crm_domain WHERE LastModifiedDate > {q.SINCE}
),
st AS (
  SELECT * FROM lk WHERE id IS NOT NULL AND id <> '' AND length(id) <= 255 AND length(salesforce_id) <= 255
  QUALIFY row_number() OVER (PARTITION BY model, id ORDER BY lastmodifieddate DESC, salesforce_id DESC) = 1
),
ct AS (SELECT model, min(id) AS type_id FROM app_content_type GROUP BY model),
m AS (SELECT st.*, ct.type_id AS content_type_id FROM st JOIN ct ON ct.model = st.model)
SELECT x.id, coalesce(x.object_id, m.id) AS object_id,
       coalesce(x.content_type_id, m.content_type_id)::INTEGER AS content_type_id,
       CASE WHEN m.id IS NOT NULL THEN m.salesforce_id ELSE x.salesforce_id END AS salesforce_id,
       x.batch,
       CASE WHEN x.id IS NOT NULL AND m.id IS NOT NULL THEN 'update'
            WHEN x.id IS NOT NULL THEN 'keep' ELSE 'insert' END AS action
FROM app_xref x FULL OUTER JOIN m ON x.object_id = m.id AND x.content_type_id = m.content_type_id
"""


class _TargetSync:
    """Per batch: the winning change per (model, integer key) among its rows."""

    def __call__(self, batch: DataFrame, batch_id: int, store: RunStore, run_id: str) -> None:
        keyed = batch.withColumn("key_value", integer_key("id")).where(F.col("key_value").isNotNull())
        delta = st.fold_latest(None, keyed, ["model", "key_value"], ["lastmodifieddate", "salesforce_id"], [])
        store.write_table("key_delta", run_id, delta)


def synced_targets(spark: SparkSession, store: RunStore, targets: dict[str, DataFrame]) -> DataFrame:
    """The organisation and domain rows the committed batches imply."""
    deltas = st.committed_deltas(store, "key_delta", KEY_STATE_SCHEMA)
    rows = deltas if deltas is not None else local_rows(spark, [], KEY_STATE_SCHEMA)
    state = st.fold_latest(None, rows, ["model", "key_value"], ["lastmodifieddate", "salesforce_id"], [])
    parts = []
    for model, base in targets.items():
        nxt = mg.update_by_key(
            base.withColumn("last_modified", F.lit(None).cast("timestamp")),
            state.where(F.col("model") == model),
            {"id": "key_value"},
            {"salesforce_id": "salesforce_id", "last_modified": "lastmodifieddate"},
        )
        parts.append(nxt.select(F.lit(model).alias("target"), "id", "name", "salesforce_id", "last_modified"))
    return reduce(DataFrame.unionByName, parts)


def streaming_target_update(
    spark: SparkSession,
    folder: str,
    since: dt.datetime | str = FULL_REFRESH_SINCE,
    store_root: str | None = None,
    max_files_per_trigger: int | None = None,
    compact_every: int = 50,
) -> DataFrame:
    """Keep organisation and domain targets current from both CRM streams;
    per integer key the change with the greatest time, then CRM id, wins, so
    an older change arriving later never overwrites a newer one."""
    store, checkpoint = _stream_setup(spark, "stream-targets", store_root)
    targets = {
        ORGANISATION.model: read_table(spark, folder, "app_organisation"),
        DOMAIN.model: read_table(spark, folder, "app_domain"),
    }
    stream = st.crm_change_stream(spark, folder, as_utc(since), max_files_per_trigger=max_files_per_trigger)
    committer = st.BatchCommitter(
        store, ["key_delta"], _TargetSync(), "stream-targets", compact=_compact_keys, compact_every=compact_every
    )
    st.run_stream(stream, committer, checkpoint)
    return synced_targets(spark, store, targets)


def _target_update_sql(model: str, table: str, target: str) -> str:
    return f"""
SELECT * FROM (
WITH
chg AS (
  SELECT Id, LastModifiedDate, {q.int_key('external_id__c')} AS key_value FROM {table}
  WHERE LastModifiedDate > {q.SINCE}
),
win AS (
  SELECT * FROM chg WHERE key_value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY key_value ORDER BY LastModifiedDate DESC, Id DESC) = 1
)
SELECT '{model}' AS target, t.id, t.name,
       CASE WHEN w.key_value IS NOT NULL THEN w.Id ELSE t.salesforce_id END AS salesforce_id,
       {q.utc('w.LastModifiedDate')} AS last_modified
FROM {target} t LEFT JOIN win w ON w.key_value = t.id
)"""


STREAMING_TARGET_UPDATE_SQL = (
    _target_update_sql("organisation", "crm_account", "app_organisation")
    + "\nUNION ALL\n"
    + _target_update_sql("domain", "crm_domain", "app_domain")
)
