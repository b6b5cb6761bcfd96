"""End-to-end runs: extract, apply, scheduled sync, landing formats.

Each job here writes into a fresh store under the session's work folder
(``spark.checkpoint.dir``), seeded from the tables in ``folder``, and returns
what the run committed, read back from the store.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from syncweave.jobs import sqlparts as q
from syncweave.jobs.params import as_utc
from syncweave.operators import change_set as cs
from syncweave.plans import runs
from syncweave.plans.changes import change_set
from syncweave.session import ensure_utc, new_workspace
from syncweave.sources.files import read_csv, write_json_pages
from syncweave.sources.local import local_rows
from syncweave.sources.store import new_run_id
from syncweave.spec import DEFAULT_NOW, DOMAIN, FULL_REFRESH_SINCE, LIVE_SPECS, ORGANISATION, ORPHAN_ORGANISATION

LIVE_ENTITIES = tuple(s.entity for s in LIVE_SPECS)
ALL_ENTITIES = LIVE_ENTITIES + (ORPHAN_ORGANISATION.entity,)


def sync_context(spark: SparkSession, folder: str, store_root: str | None = None) -> runs.SyncContext:
    """A sync over the tables in ``folder`` with its state in ``store_root``
    (a fresh folder under the work root when not given)."""
    ensure_utc(spark)
    return runs.SyncContext(spark, folder, store_root or new_workspace(spark, "sync"))


def _committed_summary(ctx: runs.SyncContext, run: runs.ExtractRun) -> DataFrame:
    """The extract summary with next_checked read back from the committed checkpoint."""
    summary = runs.extract_summary(ctx.spark, run).drop("next_checked")
    saved = ctx.store.read_checkpoint().select("entity", F.col("last_checked").alias("next_checked"))
    return summary.join(saved, "entity", "left")


def extract_changes(spark: SparkSession, folder: str, now: dt.datetime | str = DEFAULT_NOW) -> DataFrame:
    """Incremental extract from the stored checkpoints: land each change set
    and the lookup, record statistics, then commit the advanced checkpoints."""
    ctx = sync_context(spark, folder)
    run = runs.extract(ctx, as_utc(now))
    runs.commit_extract(ctx, run, LIVE_ENTITIES)
    return _committed_summary(ctx, run)


def extract_manifest(spark: SparkSession, folder: str, now: dt.datetime | str = DEFAULT_NOW) -> DataFrame:
    """The manifest an extract run saves for apply, read back from the run."""
    ctx = sync_context(spark, folder)
    run = runs.extract(ctx, as_utc(now))
    runs.commit_extract(ctx, run, LIVE_ENTITIES)
    return spark.read.schema(runs.MANIFEST_SCHEMA).json(ctx.store.landing_path(run.run_id, "manifest")).drop("target")


def full_refresh_extract(spark: SparkSession, folder: str, now: dt.datetime | str = DEFAULT_NOW) -> DataFrame:
    """Rewind every checkpoint to the full-refresh point, then extract both
    entities from there and advance their checkpoints to ``now``."""
    ctx = sync_context(spark, folder)
    runs.reset_checkpoints(ctx, FULL_REFRESH_SINCE, ALL_ENTITIES)
    run = runs.extract(ctx, as_utc(now))
    runs.commit_extract(ctx, run, LIVE_ENTITIES)
    return _committed_summary(ctx, run)


def orphan_extract(
    spark: SparkSession, folder: str, since: dt.datetime | str = FULL_REFRESH_SINCE, now: dt.datetime | str = DEFAULT_NOW
) -> DataFrame:
    """The dormant orphan entity as a run of its own: changed accounts no
    domain references, landed as model 'orphan', with statistics under
    orphanOrganisation and its checkpoint advanced after the commit."""
    ctx = sync_context(spark, folder)
    run = runs.extract(
        ctx, as_utc(now), since={ORPHAN_ORGANISATION.entity: as_utc(since)}, visible_until=None, specs=(), include_orphans=True
    )
    runs.commit_extract(ctx, run, (ORPHAN_ORGANISATION.entity,))
    landed = ctx.store.landing_path(run.run_id, ORPHAN_ORGANISATION.entity)
    return read_csv(spark, landed, cs.change_set_schema(ORPHAN_ORGANISATION)).select(
        "salesforce_id", "name", "object_id", "model", "lastmodifieddate"
    )


def csv_landing(
    spark: SparkSession, folder: str, since: dt.datetime | str = FULL_REFRESH_SINCE, store_root: str | None = None
) -> DataFrame:
    """Land every entity's change set and the lookup as CSV; read the account
    change set back with its declared schema."""
    ctx = sync_context(spark, folder, store_root)
    frames = [(spec, change_set(spark, folder, spec, as_utc(since))) for spec in LIVE_SPECS]
    run = runs.land(ctx, new_run_id(), DEFAULT_NOW, {}, frames)
    return read_csv(spark, ctx.store.landing_path(run.run_id, ORGANISATION.entity), cs.change_set_schema(ORGANISATION))


_PAGE_SCHEMA = T.StructType(
    [f for f in cs.change_set_schema(DOMAIN).fields]
    + [
        T.StructField("entity", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("file_key", T.StringType()),
    ]
)


def json_page_sink(
    spark: SparkSession,
    folder: str,
    run_id: str = "r1",
    page_size: int = 2000,
    since: dt.datetime | str = FULL_REFRESH_SINCE,
) -> DataFrame:
    """Land both change sets as numbered JSON pages of ``page_size`` rows,
    partitioned by entity and run; list the pages as read back."""
    ensure_utc(spark)
    s = as_utc(since)
    frames = [change_set(spark, folder, spec, s).withColumn("entity", F.lit(spec.entity)) for spec in LIVE_SPECS]
    rows = frames[0].unionByName(frames[1], allowMissingColumns=True)
    path = new_workspace(spark, "json-pages")
    write_json_pages(rows, path, page_size, ["salesforce_id"], run_id)
    from syncweave.sources.files import TIMESTAMP_FORMAT

    back = spark.read.schema(_PAGE_SCHEMA).option("timestampFormat", TIMESTAMP_FORMAT).json(path)
    return back.groupBy("entity", "run_id", "file_key").agg(F.count(F.lit(1)).alias("row_count")).select(
        "entity",
        "run_id",
        F.regexp_extract("file_key", r"\.([0-9]{6})\.json$", 1).cast("int").alias("page"),
        "row_count",
        "file_key",
    )


def apply_changes(spark: SparkSession, folder: str, now: dt.datetime | str = DEFAULT_NOW) -> DataFrame:
    """Apply one full-refresh extract (all rows visible) to the organisation,
    domain and xref targets under one commit."""
    ctx = sync_context(spark, folder)
    since = {e: FULL_REFRESH_SINCE for e in LIVE_ENTITIES}
    run = runs.extract(ctx, as_utc(now), since=since, visible_until=None)
    result = runs.apply(ctx, run, checkpoint_entities=LIVE_ENTITIES)
    return runs.apply_summary(spark, result)


def scheduled_sync(spark: SparkSession, folder: str, now: dt.datetime | str = DEFAULT_NOW) -> DataFrame:
    """One scheduled run: extract from the stored checkpoints, apply, commit
    targets and advanced checkpoints together."""
    ctx = sync_context(spark, folder)
    run = runs.extract(ctx, as_utc(now))
    result = runs.apply(ctx, run, checkpoint_entities=LIVE_ENTITIES)
    return runs.apply_summary(spark, result)


# Reference SQL.

_CK_ORG = "(SELECT CAST(last_checked AS TIMESTAMPTZ) FROM sync_checkpoint WHERE entity = 'organisation')"
_CK_DOM = "(SELECT CAST(last_checked AS TIMESTAMPTZ) FROM sync_checkpoint WHERE entity = 'domainRelation')"


def _summary_sql(org_since: str, dom_since: str, visible: str | None) -> str:
    return f"""
WITH
acc AS ({q.current('crm_account', visible)}),
dom AS ({q.current('crm_domain', visible)})
SELECT 'organisation' AS entity, 'organisation' AS model, ({org_since} AT TIME ZONE 'UTC') AS since,
       TIMESTAMP '2025-01-05 00:00:00' AS until,
       (SELECT count(*) FROM acc WHERE LastModifiedDate > {org_since})::BIGINT AS records,
       TIMESTAMP '2025-01-05 00:00:00' AS next_checked
UNION ALL
SELECT 'domainRelation', 'domain', ({dom_since} AT TIME ZONE 'UTC'), TIMESTAMP '2025-01-05 00:00:00',
       (SELECT count(*) FROM dom WHERE LastModifiedDate > {dom_since})::BIGINT, TIMESTAMP '2025-01-05 00:00:00'
"""


EXTRACT_CHANGES_SQL = _summary_sql(_CK_ORG, _CK_DOM, q.NOW)
FULL_REFRESH_EXTRACT_SQL = _summary_sql(q.SINCE, q.SINCE, q.NOW)

CSV_LANDING_SQL = f"""
WITH cur AS ({q.current('crm_account')})
SELECT Id AS salesforce_id, Name AS name, external_id__c AS id, 'organisation' AS model,
       {q.utc('LastModifiedDate')} AS lastmodifieddate
FROM cur WHERE LastModifiedDate > {q.SINCE}
"""

JSON_PAGE_SINK_SQL = f"""
WITH
acc AS ({q.current('crm_account')}),
dom AS ({q.current('crm_domain')}),
n AS (
  SELECT 'organisation' AS entity, (SELECT count(*) FROM acc WHERE LastModifiedDate > {q.SINCE}) AS rows
  UNION ALL SELECT 'domainRelation', (SELECT count(*) FROM dom WHERE LastModifiedDate > {q.SINCE})
),
p AS (SELECT entity, rows, unnest(range(1, CAST(ceil(rows / 2000.0) AS BIGINT) + 1)) AS page FROM n WHERE rows > 0)
SELECT entity, 'r1' AS run_id, page::INTEGER AS page, least(2000, rows - (page - 1) * 2000)::BIGINT AS row_count,
       'crm-changes-' || entity || '-r1.' || lpad(page::VARCHAR, 6, '0') || '.json' AS file_key
FROM p
"""


def _apply_sql(org_since: str, dom_since: str, visible: str | None) -> str:
    return f"""
WITH
{q.winners_ctes('crm_account', org_since, visible, prefix='o_')},
{q.winners_ctes('crm_domain', dom_since, visible, prefix='d_')},
{q.lookup_ctes(org_since, visible, dom_since)},
m AS (SELECT * FROM typed WHERE type_found),
xm AS (SELECT count(*) AS n FROM app_xref x JOIN m ON x.object_id = m.id AND x.content_type_id = m.content_type_id),
xi AS (
  SELECT count(*) AS n FROM m
  WHERE NOT EXISTS (SELECT 1 FROM app_xref x WHERE x.object_id = m.id AND x.content_type_id = m.content_type_id)
)
SELECT 'organisation' AS target, (SELECT count(*) FROM app_organisation)::BIGINT AS rows_before,
       (SELECT count(*) FROM app_organisation)::BIGINT AS rows_after,
       (SELECT count(*) FROM app_organisation t JOIN o_win w ON w.key_value = t.id)::BIGINT AS updated, 0::BIGINT AS inserted
UNION ALL
SELECT 'domain', (SELECT count(*) FROM app_domain), (SELECT count(*) FROM app_domain),
       (SELECT count(*) FROM app_domain t JOIN d_win w ON w.key_value = t.id), 0
UNION ALL
SELECT 'xref', (SELECT count(*) FROM app_xref), (SELECT count(*) FROM app_xref) + (SELECT n FROM xi),
       (SELECT n FROM xm), (SELECT n FROM xi)
"""


APPLY_CHANGES_SQL = _apply_sql(q.SINCE, q.SINCE, None)
SCHEDULED_SYNC_SQL = _apply_sql(_CK_ORG, _CK_DOM, q.NOW)


def backfill_windows(
    spark: SparkSession,
    folder: str,
    step_days: float = 30.0,
    now: dt.datetime | str = DEFAULT_NOW,
    store_root: str | None = None,
) -> DataFrame:
    """Catch up from the full-refresh point in consecutive (since, until]
    windows of ``step_days``, each committed with its checkpoint; the final
    lookup value per (model, id) and the window it came from."""
    from syncweave.plans.backfill import backfill

    ctx = sync_context(spark, folder, store_root)
    return backfill(ctx, FULL_REFRESH_SINCE, dt.timedelta(days=step_days), as_utc(now))


def _backfill_sql(step_days: int = 30, now: dt.datetime = DEFAULT_NOW) -> str:
    from syncweave.plans.backfill import windows

    n = len(windows(FULL_REFRESH_SINCE, dt.timedelta(days=step_days), now))
    t0 = q.ts("2023-01-01 00:00:01+00")
    end = q.ts(now.strftime("%Y-%m-%d %H:%M:%S+00"))
    return f"""
WITH
w AS (
  SELECT k, {t0} + k * INTERVAL {step_days} DAY AS lo, least({t0} + (k + 1) * INTERVAL {step_days} DAY, {end}) AS hi
  FROM range(0, {n}) t(k)
),
av AS (SELECT a.*, w.k, w.lo, w.hi FROM crm_account a JOIN w ON a.SystemModstamp <= w.hi),
dv AS (SELECT d.*, w.k, w.lo, w.hi FROM crm_domain d JOIN w ON d.SystemModstamp <= w.hi),
ac AS (SELECT * FROM av QUALIFY row_number() OVER (PARTITION BY Id, k ORDER BY {q.ACCOUNT_ORDER}) = 1),
dc AS (SELECT * FROM dv QUALIFY row_number() OVER (PARTITION BY Id, k ORDER BY {q.DOMAIN_ORDER}) = 1),
ext AS (
  SELECT 'organisation' AS model, external_id__c AS id, Id AS salesforce_id, LastModifiedDate AS lmd, hi
  FROM ac WHERE LastModifiedDate > lo AND LastModifiedDate <= hi
  UNION ALL
  SELECT 'domain', external_id__c, Id, LastModifiedDate, hi FROM dc WHERE LastModifiedDate > lo AND LastModifiedDate <= hi
)
SELECT model, id, salesforce_id, {q.utc('lmd')} AS lastmodifieddate, {q.utc('hi')} AS window_end
FROM ext WHERE id IS NOT NULL AND id <> ''
QUALIFY row_number() OVER (PARTITION BY model, id ORDER BY hi DESC, lmd DESC, salesforce_id DESC) = 1
"""


BACKFILL_WINDOWS_SQL = _backfill_sql()


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("committed_at", T.StringType()),
        T.StructField("tables", T.ArrayType(T.StringType())),
    ]
)


def run_report(ctx: runs.SyncContext) -> DataFrame:
    """One row per committed sync run of a store: its tables, the lookup rows
    it quarantined by reason, and the reconciliation checks that failed."""
    spark, store = ctx.spark, ctx.store
    synced = [r for r in store.commit_records() if r["kind"] == "sync"]
    base = local_rows(spark, [(r["run_id"], r["committed_at"], r["tables"]) for r in synced], REPORT_SCHEMA)
    if not synced:
        return base.select("run_id", "committed_at", "tables", F.lit(0).cast("bigint").alias("rejects_too_long"),
                           F.lit(0).cast("bigint").alias("rejects_unknown_model"), F.lit(0).cast("bigint").alias("rejects_bad_key"),
                           F.array().cast("array<string>").alias("failed_checks"))
    rejects = reduce(
        DataFrame.unionByName,
        [spark.read.parquet(store.landing_path(r["run_id"], "rejects")).withColumn("run_id", F.lit(r["run_id"])) for r in synced],
    ).groupBy("run_id").agg(
        *[F.sum((F.col("reason") == reason).cast("long")).alias(f"rejects_{reason}") for reason in ("too_long", "unknown_model", "bad_key")]
    )
    checks = reduce(
        DataFrame.unionByName,
        [
            spark.read.schema("check_name string, expected bigint, actual bigint, ok boolean")
            .json(store.landing_path(r["run_id"], "reconcile"))
            .withColumn("run_id", F.lit(r["run_id"]))
            for r in synced
        ],
    ).groupBy("run_id").agg(F.sort_array(F.collect_list(F.when(~F.col("ok"), F.col("check_name")))).alias("failed_checks"))
    out = base.join(rejects, "run_id", "left").join(checks, "run_id", "left")
    return out.select(
        "run_id",
        "committed_at",
        "tables",
        *[F.coalesce(F.col(f"rejects_{x}"), F.lit(0)).cast("bigint").alias(f"rejects_{x}") for x in ("too_long", "unknown_model", "bad_key")],
        F.coalesce(F.col("failed_checks"), F.array().cast("array<string>")).alias("failed_checks"),
    )


def sync_run_report(spark: SparkSession, folder: str, now: dt.datetime | str = DEFAULT_NOW) -> DataFrame:
    """Run one full-refresh sync (as apply_changes) and report it: tables
    committed, lookup rows quarantined by reason, failed reconciliation checks."""
    ctx = sync_context(spark, folder)
    since = {e: FULL_REFRESH_SINCE for e in LIVE_ENTITIES}
    run = runs.extract(ctx, as_utc(now), since=since, visible_until=None)
    runs.apply(ctx, run, checkpoint_entities=LIVE_ENTITIES)
    return run_report(ctx)
