"""Jobs on the application's organisation and domain tables."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncweave.functions.keys import host_name, integer_key
from syncweave.jobs import sqlparts as q
from syncweave.jobs.params import as_utc
from syncweave.operators import audit
from syncweave.operators import merge as mg
from syncweave.operators import relations as rel
from syncweave.operators.change_set import normalise
from syncweave.plans.changes import current
from syncweave.session import ensure_utc
from syncweave.sources.tables import read_table
from syncweave.spec import DOMAIN, FULL_REFRESH_SINCE, ORGANISATION, EntitySpec

TARGETS: tuple[EntitySpec, ...] = (ORGANISATION, DOMAIN)


def target_changes(spark: SparkSession, folder: str, spec: EntitySpec, since: dt.datetime | str) -> DataFrame:
    ensure_utc(spark)
    images = current(spark, folder, spec, since=as_utc(since), keep=())
    return normalise(images, spec, ("Id", "external_id__c")).select("salesforce_id", "id", "lastmodifieddate")


def next_target_state(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Target rows whose id equals a change's integer key take the latest
    change's salesforce_id; nothing is inserted or removed."""
    winners = mg.winners_by_integer_key(changes)
    return mg.update_by_key(target, winners, {"id": "key_value"}, {"salesforce_id": "salesforce_id"})


def update_organisation(spark: SparkSession, folder: str, since: dt.datetime | str = FULL_REFRESH_SINCE) -> DataFrame:
    """Next state of application organisations after the key update."""
    changes = target_changes(spark, folder, ORGANISATION, since)
    return next_target_state(read_table(spark, folder, "app_organisation"), changes)


def update_domain(spark: SparkSession, folder: str, since: dt.datetime | str = FULL_REFRESH_SINCE) -> DataFrame:
    """Next state of application domains after the key update."""
    changes = target_changes(spark, folder, DOMAIN, since)
    return next_target_state(read_table(spark, folder, "app_domain"), changes).select(
        "id", "name", "salesforce_id", "salesforce_organisation_id", "matched"
    )


def _update_sql(table: str, target: str, cols: str) -> str:
    return f"""
WITH {q.winners_ctes(table)}
SELECT {cols}, CASE WHEN w.key_value IS NOT NULL THEN w.salesforce_id ELSE t.salesforce_id END AS salesforce_id,
       w.key_value IS NOT NULL AS matched
FROM {target} t LEFT JOIN win w ON w.key_value = t.id
"""


UPDATE_ORGANISATION_SQL = _update_sql("crm_account", "app_organisation", "t.id, t.name")
UPDATE_DOMAIN_SQL = f"""
SELECT id, name, salesforce_id, salesforce_organisation_id, matched FROM (
{_update_sql("crm_domain", "app_domain", "t.id, t.name, t.salesforce_organisation_id")}
)
"""


def _per_target(spark: SparkSession, folder: str, since, build) -> DataFrame:
    parts = [
        build(spec, target_changes(spark, folder, spec, since), read_table(spark, folder, spec.target_table))
        for spec in TARGETS
    ]
    return reduce(DataFrame.unionByName, parts)


def update_counts(spark: SparkSession, folder: str, since: dt.datetime | str = FULL_REFRESH_SINCE) -> DataFrame:
    """Per target: change rows, keyed rows, matched and actually changed target rows."""
    return _per_target(spark, folder, since, lambda s, c, t: audit.update_counts(s.model, c, t))


def _counts_sql(model: str, table: str, target: str) -> str:
    return f"""
SELECT * FROM (
WITH {q.winners_ctes(table)}
SELECT '{model}' AS target,
       (SELECT count(*) FROM chg) AS change_rows,
       (SELECT count(*) FROM chg WHERE key_value IS NOT NULL) AS keyed,
       (SELECT count(*) FROM {target} t JOIN win w ON w.key_value = t.id) AS matched,
       (SELECT count(*) FROM {target} t JOIN win w ON w.key_value = t.id
        WHERE t.salesforce_id IS DISTINCT FROM w.salesforce_id) AS changed
)"""


UPDATE_COUNTS_SQL = (
    _counts_sql("organisation", "crm_account", "app_organisation")
    + "\nUNION ALL\n"
    + _counts_sql("domain", "crm_domain", "app_domain")
)


def target_drift(spark: SparkSession, folder: str, since: dt.datetime | str = FULL_REFRESH_SINCE) -> DataFrame:
    """Target rows whose stored salesforce_id the key update would change."""
    return _per_target(spark, folder, since, lambda s, c, t: audit.target_drift(s.model, c, t))


def _drift_sql(model: str, table: str, target: str) -> str:
    return f"""
SELECT * FROM (
WITH {q.winners_ctes(table)}
SELECT '{model}' AS target, t.id, t.salesforce_id AS stored, w.salesforce_id AS incoming
FROM {target} t JOIN win w ON w.key_value = t.id
WHERE t.salesforce_id IS DISTINCT FROM w.salesforce_id
)"""


TARGET_DRIFT_SQL = (
    _drift_sql("organisation", "crm_account", "app_organisation")
    + "\nUNION ALL\n"
    + _drift_sql("domain", "crm_domain", "app_domain")
)


def find_dangling_keys(spark: SparkSession, folder: str, since: dt.datetime | str = FULL_REFRESH_SINCE) -> DataFrame:
    """Change rows whose valid key names no target row, before deduplication."""

    def build(spec: EntitySpec, changes: DataFrame, target: DataFrame) -> DataFrame:
        return rel.find_dangling_keys(changes, target).select(
            F.lit(spec.model).alias("target"),
            "salesforce_id",
            F.col("id").alias("external_id__c"),
            "key_value",
        )

    return _per_target(spark, folder, since, build)


def _dangling_sql(model: str, table: str, target: str) -> str:
    return f"""
SELECT * FROM (
WITH {q.winners_ctes(table)}
SELECT '{model}' AS target, c.salesforce_id, c.id AS external_id__c, c.key_value
FROM chg c WHERE c.key_value IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {target} t WHERE t.id = c.key_value)
)"""


FIND_DANGLING_KEYS_SQL = (
    _dangling_sql("organisation", "crm_account", "app_organisation")
    + "\nUNION ALL\n"
    + _dangling_sql("domain", "crm_domain", "app_domain")
)


def _as_target_rows(model: str, frame: DataFrame) -> DataFrame:
    org = "salesforce_organisation_id"
    return frame.select(
        F.lit(model).alias("target"),
        "id",
        "name",
        "salesforce_id",
        (F.col(org) if org in frame.columns else F.lit(None).cast("string")).alias(org),
    )


def null_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every target row with its entity's null-out columns cleared."""
    parts = [
        _as_target_rows(spec.model, mg.null_columns(read_table(spark, folder, spec.target_table), spec.null_fields))
        for spec in TARGETS
    ]
    return reduce(DataFrame.unionByName, parts)


NULL_COLUMNS_SQL = """
SELECT 'organisation' AS target, id, name, NULL::VARCHAR AS salesforce_id, NULL::VARCHAR AS salesforce_organisation_id
FROM app_organisation
UNION ALL
SELECT 'domain', id, name, NULL::VARCHAR, NULL::VARCHAR FROM app_domain
"""


def insert_unkeyed(spark: SparkSession, folder: str, since: dt.datetime | str = FULL_REFRESH_SINCE) -> DataFrame:
    """Change rows without a join key, as rows to append carrying only the
    join and update columns; rows the target already holds are skipped."""

    def build(spec: EntitySpec, changes: DataFrame, target: DataFrame) -> DataFrame:
        rows = mg.insert_unkeyed(target, changes, spec.join_fields, spec.update_fields)
        return rows.select(F.lit(spec.model).alias("target"), "id", "salesforce_id")

    return _per_target(spark, folder, since, build)


def _unkeyed_sql(model: str, table: str, target: str) -> str:
    return f"""
SELECT * FROM (
WITH {q.winners_ctes(table)}
SELECT '{model}' AS target, NULL::BIGINT AS id, c.salesforce_id
FROM chg c WHERE (c.id IS NULL OR c.id = '')
  AND NOT EXISTS (SELECT 1 FROM {target} t WHERE t.salesforce_id = c.salesforce_id)
)"""


INSERT_UNKEYED_SQL = (
    _unkeyed_sql("organisation", "crm_account", "app_organisation")
    + "\nUNION ALL\n"
    + _unkeyed_sql("domain", "crm_domain", "app_domain")
)


def full_refresh_with_null_out(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh: clear the null-out columns on every target row, then
    apply the change sets since the full-refresh checkpoint by key."""

    def build(spec: EntitySpec, changes: DataFrame, target: DataFrame) -> DataFrame:
        cleared = mg.null_columns(target, spec.null_fields)
        return _as_target_rows(spec.model, next_target_state(cleared, changes))

    return _per_target(spark, folder, FULL_REFRESH_SINCE, build)


def _refresh_sql(model: str, table: str, target: str, org: str) -> str:
    return f"""
SELECT * FROM (
WITH {q.winners_ctes(table)}
SELECT '{model}' AS target, t.id, t.name, w.salesforce_id AS salesforce_id, {org} AS salesforce_organisation_id
FROM {target} t LEFT JOIN win w ON w.key_value = t.id
)"""


FULL_REFRESH_WITH_NULL_OUT_SQL = (
    _refresh_sql("organisation", "crm_account", "app_organisation", "NULL::VARCHAR")
    + "\nUNION ALL\n"
    + _refresh_sql("domain", "crm_domain", "app_domain", "NULL::VARCHAR")
)


def salesforce_id_health(spark: SparkSession, folder: str) -> DataFrame:
    """Every organisation and domain row's stored salesforce_id checked
    against the CRM: does it name a current record (exactly, in 15-character
    form or lower-cased), and is it the record whose key is the row's id?"""
    ensure_utc(spark)
    parts = []
    for spec in TARGETS:
        images = current(spark, folder, spec, keep=())
        changes = normalise(images, spec, ("Id", "external_id__c")).select("salesforce_id", "id", "lastmodifieddate")
        health = rel.salesforce_id_health(
            read_table(spark, folder, spec.target_table),
            rel.id_aliases(images.select("Id")),
            mg.winners_by_integer_key(changes),
        )
        parts.append(health.select(F.lit(spec.model).alias("target"), *health.columns))
    return reduce(DataFrame.unionByName, parts)


def _health_sql(model: str, table: str, target: str) -> str:
    return f"""
SELECT * FROM (
WITH
{q.winners_ctes(table, "TIMESTAMPTZ '1900-01-01 00:00:00+00'")},
al AS (
  SELECT alias, arg_max(kind, (-r, Id)) AS kind, arg_max(Id, (-r, Id)) AS resolved_id FROM (
    SELECT Id AS alias, 0 AS r, 'exact' AS kind, Id FROM cur
    UNION ALL SELECT left(Id, 15), 1, 'short', Id FROM cur
    UNION ALL SELECT lower(Id), 2, 'lower', Id FROM cur
  ) GROUP BY alias
)
SELECT '{model}' AS target, t.id, t.salesforce_id,
       CASE WHEN t.salesforce_id IS NULL OR trim(t.salesforce_id) = '' THEN 'missing'
            ELSE coalesce(a.kind, 'unknown') END AS status,
       CASE WHEN NOT (t.salesforce_id IS NULL OR trim(t.salesforce_id) = '') THEN a.resolved_id END AS resolved_id,
       w.salesforce_id AS expected_id,
       coalesce(CASE WHEN NOT (t.salesforce_id IS NULL OR trim(t.salesforce_id) = '') THEN a.resolved_id END
                = w.salesforce_id, false) AS agrees
FROM {target} t LEFT JOIN al a ON a.alias = t.salesforce_id LEFT JOIN win w ON w.key_value = t.id
)"""


SALESFORCE_ID_HEALTH_SQL = (
    _health_sql("organisation", "crm_account", "app_organisation")
    + "\nUNION ALL\n"
    + _health_sql("domain", "crm_domain", "app_domain")
)


def domain_name_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Current CRM domains whose host name, normalised, differs from the name
    of the application domain their key names (the latest record per key)."""
    ensure_utc(spark)
    images = current(spark, folder, DOMAIN, keep=())
    keyed = images.select(
        integer_key("external_id__c").alias("key_value"), "Id", "Name", "LastModifiedDate"
    ).where(F.col("key_value").isNotNull())
    winners = keyed.groupBy("key_value").agg(F.max(F.struct("LastModifiedDate", "Id", "Name")).alias("_w")).select(
        "key_value", F.col("_w.Id").alias("salesforce_id"), F.col("_w.Name").alias("crm_name")
    )
    app = read_table(spark, folder, "app_domain").select(F.col("id").alias("key_value"), F.col("name").alias("app_name"))
    joined = winners.join(app, "key_value", "inner").withColumn("host", host_name("crm_name"))
    return joined.where(~F.col("host").eqNullSafe(F.col("app_name"))).select(
        "key_value", "salesforce_id", "crm_name", "host", "app_name"
    )


_HOST_SQL = (
    "regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(trim(w.Name)), "
    "'^[a-z][a-z0-9+.-]*://', ''), '/.*$', ''), '\\.+$', ''), '^www\\.', '')"
)

DOMAIN_NAME_MISMATCHES_SQL = f"""
WITH
cur AS ({q.current('crm_domain')}),
k AS (SELECT Id, Name, LastModifiedDate, {q.int_key('external_id__c')} AS key_value FROM cur),
w AS (
  SELECT * FROM k WHERE key_value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY key_value ORDER BY LastModifiedDate DESC, Id DESC, Name DESC) = 1
),
j AS (SELECT w.key_value, w.Id AS salesforce_id, w.Name AS crm_name, {_HOST_SQL} AS host, a.name AS app_name
      FROM w JOIN app_domain a ON a.id = w.key_value)
SELECT * FROM j WHERE host IS DISTINCT FROM app_name
"""
