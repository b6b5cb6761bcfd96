"""Control data of the sync: checkpoints, run times and run statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncweave.functions.timefmt import epoch_text, iso_is_valid, iso_text, parse_iso, parse_iso_strict
from syncweave.jobs import sqlparts as q
from syncweave.jobs.params import as_utc
from syncweave.operators import audit
from syncweave.plans.changes import change_set
from syncweave.session import ensure_utc, new_workspace
from syncweave.sources.store import RunStatsStore
from syncweave.sources.tables import read_table
from syncweave.spec import DEFAULT_NOW, FULL_REFRESH_SINCE, LIVE_SPECS, EntitySpec

LIVE_ENTITIES = tuple(s.entity for s in LIVE_SPECS)


def parse_checkpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Stored checkpoint text parsed to UTC timestamps, with its validity."""
    ensure_utc(spark)
    rows = read_table(spark, folder, "sync_checkpoint")
    return rows.select("entity", "last_checked", parse_iso("last_checked").alias("parsed"), iso_is_valid("last_checked").alias("valid"))


_ISO_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?(Z|[+-][0-9]{2}:[0-9]{2})"

PARSE_CHECKPOINT_SQL = f"""
WITH c AS (
  SELECT entity, last_checked,
         regexp_full_match(last_checked, '{_ISO_RE}') AND TRY_CAST(last_checked AS TIMESTAMPTZ) IS NOT NULL AS valid
  FROM sync_checkpoint
)
SELECT entity, last_checked,
       CASE WHEN valid THEN (TRY_CAST(last_checked AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END AS parsed, valid
FROM c
"""


def stored_checkpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Stored checkpoints as (entity, last_checked timestamp); text that does
    not parse fails the job rather than resetting the entity."""
    ensure_utc(spark)
    rows = read_table(spark, folder, "sync_checkpoint")
    return rows.select("entity", parse_iso_strict("last_checked").alias("last_checked"))


def checkpoint_bounds(checkpoints: DataFrame) -> dict[str, dt.datetime]:
    """The checkpoints as literals, one per entity, so that each entity's time
    filter reaches its scan.  Control data: one row per entity."""
    return {r["entity"]: as_utc(r["last_checked"]) for r in checkpoints.collect()}


def advanced_checkpoints(checkpoints: DataFrame, now: dt.datetime, extracted: tuple[str, ...]) -> DataFrame:
    """Next checkpoint per entity: the run start for extracted entities, even
    without rows; others keep theirs."""
    after = F.when(F.col("entity").isin(*extracted), F.lit(now)).otherwise(F.col("last_checked"))
    return checkpoints.select(
        "entity",
        F.col("last_checked").alias("last_checked_before"),
        after.alias("last_checked_after"),
    ).withColumn("last_checked_text", iso_text("last_checked_after"))


def advance_checkpoint(
    spark: SparkSession,
    folder: str,
    now: dt.datetime | str = DEFAULT_NOW,
    entities: tuple[str, ...] = LIVE_ENTITIES,
) -> DataFrame:
    """The checkpoints a committed run would save."""
    return advanced_checkpoints(stored_checkpoints(spark, folder), as_utc(now), tuple(entities))


ADVANCE_CHECKPOINT_SQL = f"""
WITH c AS (SELECT entity, (CAST(last_checked AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS before FROM sync_checkpoint),
a AS (
  SELECT entity, before,
         CASE WHEN entity IN ('organisation', 'domainRelation') THEN TIMESTAMP '2025-01-05 00:00:00' ELSE before END AS after
  FROM c
)
SELECT entity, before AS last_checked_before, after AS last_checked_after,
       strftime(after, '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' AS last_checked_text
FROM a
"""


def format_run_time(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct landed fetch time as the CRM's ISO literal and as
    fractional epoch-seconds text, both exact to the microsecond."""
    ensure_utc(spark)
    times = read_table(spark, folder, "crm_api_pages").select("fetched_at").distinct()
    return times.select("fetched_at", iso_text("fetched_at").alias("iso_text"), epoch_text("fetched_at").alias("epoch_text"))


FORMAT_RUN_TIME_SQL = """
SELECT DISTINCT (fetched_at AT TIME ZONE 'UTC') AS fetched_at,
       strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' AS iso_text,
       (epoch_us(fetched_at) // 1000000)::VARCHAR || '.' || lpad((epoch_us(fetched_at) % 1000000)::VARCHAR, 6, '0') AS epoch_text
FROM crm_api_pages
"""


def entity_change_sets(
    spark: SparkSession, folder: str, since_by_entity: dict[str, dt.datetime], now: dt.datetime, specs: tuple[EntitySpec, ...] = LIVE_SPECS
) -> dict[str, DataFrame]:
    # An entity without a stored checkpoint starts from the full-refresh point.
    return {
        s.entity: change_set(spark, folder, s, since_by_entity.get(s.entity, FULL_REFRESH_SINCE), now) for s in specs
    }


def run_counts(spark: SparkSession, folder: str, now: dt.datetime | str = DEFAULT_NOW) -> DataFrame:
    """Rows one run extracts per entity from its stored checkpoint, before
    any key filtering, with the run time as epoch-seconds text."""
    run_at = as_utc(now)
    bounds = checkpoint_bounds(stored_checkpoints(spark, folder))
    sets = entity_change_sets(spark, folder, bounds, run_at)
    return audit.run_counts(sets, epoch_text(F.lit(run_at))).select("entity", "records", "as_at_datetime")


def _run_counts_sql(now: str = "2025-01-05 00:00:00+00") -> str:
    return f"""
WITH
ck AS (SELECT entity, CAST(last_checked AS TIMESTAMPTZ) AS since FROM sync_checkpoint),
acc AS ({q.current('crm_account', q.ts(now))}),
dom AS ({q.current('crm_domain', q.ts(now))}),
counts AS (
  SELECT 'organisation' AS entity, (SELECT count(*) FROM acc WHERE LastModifiedDate > (SELECT since FROM ck WHERE entity = 'organisation')) AS records
  UNION ALL
  SELECT 'domainRelation', (SELECT count(*) FROM dom WHERE LastModifiedDate > (SELECT since FROM ck WHERE entity = 'domainRelation'))
)
SELECT entity, records::BIGINT AS records,
       (epoch_us({q.ts(now)}) // 1000000)::VARCHAR || '.' || lpad((epoch_us({q.ts(now)}) % 1000000)::VARCHAR, 6, '0') AS as_at_datetime
FROM counts
"""


RUN_COUNTS_SQL = _run_counts_sql()


def merge_run_stats(history: DataFrame, new_rows: DataFrame) -> DataFrame:
    """History with one run's rows merged in: a new row replaces every history
    row of its (entity, as_at_datetime); a pair held only by the history more
    than once keeps its greatest records."""
    hist = history.groupBy("entity", "as_at_datetime").agg(F.max("records").alias("records"))
    kept = hist.join(new_rows.select("entity", "as_at_datetime"), ["entity", "as_at_datetime"], "left_anti")
    return kept.unionByName(new_rows.select("entity", "as_at_datetime", "records"))


def run_stats_upsert(spark: SparkSession, folder: str, now: dt.datetime | str = DEFAULT_NOW) -> DataFrame:
    """The run-statistics history after merging one run's counts.

    The history is stored partitioned by entity and run time; the run's rows
    are written with dynamic partition overwrite, replacing only their own
    partitions, and the result is read back from the store.
    """
    store = RunStatsStore(spark, new_workspace(spark, "run-stats"))
    store.write(read_table(spark, folder, "sync_run_stats").groupBy("entity", "as_at_datetime").agg(F.max("records").alias("records")))
    store.write(run_counts(spark, folder, now))
    return store.read().select("entity", "as_at_datetime", "records")


RUN_STATS_UPSERT_SQL = f"""
WITH new AS ({_run_counts_sql()}),
hist AS (SELECT entity, as_at_datetime, max(records) AS records FROM sync_run_stats GROUP BY entity, as_at_datetime)
SELECT entity, as_at_datetime, records FROM hist h
WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.entity = h.entity AND n.as_at_datetime = h.as_at_datetime)
UNION ALL
SELECT entity, as_at_datetime, records FROM new
"""
