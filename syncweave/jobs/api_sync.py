"""Syncing from the landed replies of the CRM query API instead of its exports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncweave.functions.keys import integer_key
from syncweave.jobs import sqlparts as q
from syncweave.jobs.pages import chain_sql
from syncweave.jobs.runs import sync_context
from syncweave.operators import change_set as cs
from syncweave.operators import page_chain as pc
from syncweave.plans import runs
from syncweave.plans.query_runs import land_query_runs
from syncweave.sources.files import read_csv
from syncweave.sources.store import new_run_id
from syncweave.sources.tables import read_table
from syncweave.spec import DEFAULT_NOW, LIVE_SPECS


def api_reply_sync(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Sync organisations, domains and the xref from every complete query run.

    The records of a run count as changed when the run started, so that the
    latest run wins.  Runs that met an error, break off or miss records change
    nothing; they are listed with the reason in the landing folder
    ``runs_not_applied``.  ``set_by`` is the start of the run that set a row."""
    ctx = sync_context(spark, folder, store_root)
    run_id = new_run_id()
    found = land_query_runs(read_table(spark, folder, "crm_api_pages"), ctx.store.landing_path(run_id, "pages"), ctx.stats)
    judged = found.summaries.withColumn("problem", found.problem())
    judged.where("problem IS NOT NULL").write.parquet(ctx.store.landing_path(run_id, "runs_not_applied"))
    records = found.records.join(judged.where("problem IS NULL").select(*pc.RUN), pc.RUN, "left_semi")
    frames = []
    for spec in LIVE_SPECS:
        changed = records.where(F.col("entity") == spec.entity).withColumn(spec.modified_col, F.col("run_start"))
        frames.append((spec, cs.normalise(changed, spec)))
    run = runs.land(ctx, run_id, DEFAULT_NOW, {}, frames)
    runs.apply(ctx, run)

    targets = []
    for spec, item in zip(LIVE_SPECS, run.manifest):
        keyed = read_csv(spark, item["files"], cs.change_set_schema(spec)).select(integer_key("id").alias("id"), "lastmodifieddate")
        latest = keyed.where("id IS NOT NULL").groupBy("id").agg(F.max("lastmodifieddate").alias("set_by"))
        rows = ctx.target(spec.model).join(latest, "id", "left")
        targets.append(rows.select(F.lit(spec.model).alias("target"), "id", "salesforce_id", "set_by"))
    return reduce(DataFrame.unionByName, targets)


API_REPLY_SYNC_SQL = chain_sql(f"""
, complete AS (
  SELECT entity, run_start FROM reached GROUP BY entity, run_start
  HAVING NOT bool_or(is_error) AND arg_max(done, pos) AND sum(n_rec) = arg_min(total, pos)
),
recs AS (
  SELECT entity, run_start, unnest(json_transform(body, '{{"records":[{{"Id":"VARCHAR","external_id__c":"VARCHAR"}}]}}').records) AS rec
  FROM reached JOIN complete USING (entity, run_start)
),
keyed AS (SELECT entity, run_start, rec.Id AS Id, {q.int_key('rec.external_id__c')} AS key FROM recs),
win AS (SELECT * FROM keyed WHERE key IS NOT NULL QUALIFY row_number() OVER (PARTITION BY entity, key ORDER BY run_start DESC, Id DESC) = 1),
targets AS (
  SELECT 'organisation' AS target, 'organisation' AS entity, id, salesforce_id FROM app_organisation
  UNION ALL SELECT 'domain', 'domainRelation', id, salesforce_id FROM app_domain
)
SELECT t.target, t.id, CASE WHEN w.key IS NULL THEN t.salesforce_id ELSE w.Id END AS salesforce_id, w.run_start AS set_by
FROM targets t LEFT JOIN win w ON w.entity = t.entity AND w.key = t.id
""")
