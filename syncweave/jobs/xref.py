"""Jobs of the xref merge: staging the lookup, matching, updating, inserting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncweave.functions.keys import canonical_key
from syncweave.jobs import sqlparts as q
from syncweave.jobs.params import as_utc
from syncweave.operators import audit
from syncweave.operators import lookup as lk
from syncweave.operators import merge as mg
from syncweave.operators import relations as rel
from syncweave.operators.joins import broadcast_if_small
from syncweave.plans.changes import current, lookup, mergeable, typed_lookup
from syncweave.session import ensure_utc
from syncweave.sources.tables import read_table
from syncweave.spec import DOMAIN, FULL_REFRESH_SINCE, ORGANISATION


def _lookup(spark: SparkSession, folder: str, since: dt.datetime | str) -> DataFrame:
    ensure_utc(spark)
    return lookup(spark, folder, as_utc(since))


def _typed(spark: SparkSession, folder: str, since: dt.datetime | str) -> DataFrame:
    return typed_lookup(_lookup(spark, folder, since), read_table(spark, folder, "app_content_type"))


def stage_lookup(spark: SparkSession, folder: str, since: dt.datetime | str = FULL_REFRESH_SINCE) -> DataFrame:
    """The lookup as staged for the merge: accepted models, keyed rows,
    declared lengths enforced, default columns added, duplicates kept."""
    return lk.stage_lookup(_lookup(spark, folder, since))


STAGE_LOOKUP_SQL = f"""
WITH {q.lookup_ctes()}
SELECT id, salesforce_id, model, {q.utc('lastmodifieddate')} AS lastmodifieddate, 0::INTEGER AS content_type_id,
       0::BIGINT AS sso_id, NULL::VARCHAR AS batch
FROM staged
"""


def lookup_rejects(spark: SparkSession, folder: str, since: dt.datetime | str = FULL_REFRESH_SINCE) -> DataFrame:
    """Lookup rows quarantined from the merge, one row per reason."""
    return lk.lookup_rejects(_lookup(spark, folder, since), read_table(spark, folder, "app_content_type"))


LOOKUP_REJECTS_SQL = f"""
WITH {q.lookup_ctes()},
keyed AS (SELECT * FROM lk WHERE model IN ('domain', 'organisation') AND id IS NOT NULL AND id <> '')
SELECT model, salesforce_id, id, 'too_long' AS reason FROM keyed
WHERE length(id) > 255 OR length(salesforce_id) > 255 OR length(model) > 100
UNION ALL
SELECT model, salesforce_id, id, 'unknown_model' FROM keyed k
WHERE NOT EXISTS (SELECT 1 FROM app_content_type c WHERE c.model = k.model)
UNION ALL
SELECT model, salesforce_id, id, 'bad_key' FROM keyed WHERE {q.int_key('id')} IS NULL
"""


def latest_per_key(spark: SparkSession, folder: str, since: dt.datetime | str = FULL_REFRESH_SINCE) -> DataFrame:
    """One staged lookup row per (model, id): latest change, then greatest salesforce_id."""
    return lk.latest_per_key(lk.stage_lookup(_lookup(spark, folder, since)))


LATEST_PER_KEY_SQL = f"""
WITH {q.lookup_ctes()}
SELECT model, id, salesforce_id, {q.utc('lastmodifieddate')} AS lastmodifieddate, candidates FROM dedup
"""


def resolve_content_type(spark: SparkSession, folder: str, since: dt.datetime | str = FULL_REFRESH_SINCE) -> DataFrame:
    """Each deduplicated lookup row with its model's content type id (0 if none)."""
    return _typed(spark, folder, since).select("model", "id", "salesforce_id", "content_type_id")


RESOLVE_CONTENT_TYPE_SQL = f"""
WITH {q.lookup_ctes()}
SELECT model, id, salesforce_id, content_type_id FROM typed
"""


def match_existing(spark: SparkSession, folder: str, since: dt.datetime | str = FULL_REFRESH_SINCE) -> DataFrame:
    """Each deduplicated lookup row with every xref row sharing its natural key."""
    typed = _typed(spark, folder, since)
    return mg.match_existing(typed, read_table(spark, folder, "app_xref")).select(
        "model", "id", "salesforce_id", "content_type_id", "sso_id"
    )


MATCH_EXISTING_SQL = f"""
WITH {q.lookup_ctes()}
SELECT t.model, t.id, t.salesforce_id, t.content_type_id, x.id AS sso_id
FROM typed t LEFT JOIN app_xref x ON x.object_id = t.id AND x.content_type_id = t.content_type_id
"""


def xref_update(spark: SparkSession, folder: str, since: dt.datetime | str = FULL_REFRESH_SINCE) -> DataFrame:
    """Existing xref rows the merge updates, before and after."""
    typed = mergeable(_typed(spark, folder, since))
    return mg.xref_updates(typed, read_table(spark, folder, "app_xref"))


XREF_UPDATE_SQL = f"""
WITH {q.lookup_ctes()}
SELECT x.id, x.object_id, x.content_type_id, x.salesforce_id AS salesforce_id_before, t.salesforce_id, x.batch,
       x.salesforce_id IS DISTINCT FROM t.salesforce_id AS changed
FROM app_xref x JOIN typed t ON x.object_id = t.id AND x.content_type_id = t.content_type_id
WHERE t.type_found
"""


def xref_insert(spark: SparkSession, folder: str, since: dt.datetime | str = FULL_REFRESH_SINCE) -> DataFrame:
    """New xref rows for lookup rows matching no existing xref row."""
    typed = mergeable(_typed(spark, folder, since))
    return mg.xref_inserts(typed, read_table(spark, folder, "app_xref"))


XREF_INSERT_SQL = f"""
WITH {q.lookup_ctes()}
SELECT t.id AS object_id, t.content_type_id, t.salesforce_id, NULL::VARCHAR AS batch
FROM typed t
WHERE t.type_found
  AND NOT EXISTS (SELECT 1 FROM app_xref x WHERE x.object_id = t.id AND x.content_type_id = t.content_type_id)
"""


def xref_upsert(spark: SparkSession, folder: str, since: dt.datetime | str = FULL_REFRESH_SINCE) -> DataFrame:
    """Every xref row after the merge, marked update, insert or keep."""
    types = read_table(spark, folder, "app_content_type")
    typed = mergeable(typed_lookup(_lookup(spark, folder, since), types))
    return mg.xref_upsert(typed, read_table(spark, folder, "app_xref"), types)


XREF_UPSERT_SQL = f"""
WITH {q.lookup_ctes()},
m AS (SELECT * FROM typed WHERE type_found)
SELECT x.id, coalesce(x.object_id, m.id) AS object_id,
       coalesce(x.content_type_id, m.content_type_id)::INTEGER AS content_type_id,
       CASE WHEN m.id IS NOT NULL THEN m.salesforce_id ELSE x.salesforce_id END AS salesforce_id,
       x.batch,
       CASE WHEN x.id IS NOT NULL AND m.id IS NOT NULL THEN 'update'
            WHEN x.id IS NOT NULL THEN 'keep' ELSE 'insert' END AS action
FROM app_xref x FULL OUTER JOIN m ON x.object_id = m.id AND x.content_type_id = m.content_type_id
"""


def xref_assign_ids(spark: SparkSession, folder: str, since: dt.datetime | str = FULL_REFRESH_SINCE) -> DataFrame:
    """Inserted xref rows with dense surrogate ids above every existing id,
    numbered in (content_type_id, object_id) order."""
    xref = read_table(spark, folder, "app_xref")
    inserts = xref_insert(spark, folder, since)
    top = xref.agg(F.max("id")).first()[0]
    numbered = mg.assign_dense_ids(inserts, ["content_type_id", "object_id"], int(top or 0))
    return numbered.select("object_id", "content_type_id", "salesforce_id", "id")


XREF_ASSIGN_IDS_SQL = f"""
WITH {q.lookup_ctes()},
ins AS (
  SELECT t.id AS object_id, t.content_type_id, t.salesforce_id FROM typed t
  WHERE t.type_found
    AND NOT EXISTS (SELECT 1 FROM app_xref x WHERE x.object_id = t.id AND x.content_type_id = t.content_type_id)
)
SELECT object_id, content_type_id, salesforce_id,
       (SELECT coalesce(max(id), 0) FROM app_xref) + row_number() OVER (ORDER BY content_type_id, object_id) AS id
FROM ins
"""


def reconcile_counts(spark: SparkSession, folder: str, since: dt.datetime | str = FULL_REFRESH_SINCE) -> DataFrame:
    """Expected against actual counts of the xref merge."""
    rows = _lookup(spark, folder, since)
    types = read_table(spark, folder, "app_content_type")
    keyed = lk.keyed_lookup(rows)
    staged = lk.resolve_content_type(lk.stage_lookup(rows), types)
    typed = typed_lookup(rows, types)
    matches = mg.match_existing(typed, read_table(spark, folder, "app_xref"))
    return audit.reconcile_counts(keyed, staged, matches)


RECONCILE_COUNTS_SQL = f"""
WITH {q.lookup_ctes()},
keyed AS (SELECT * FROM lk WHERE model IN ('domain', 'organisation') AND id IS NOT NULL AND id <> ''),
st AS (SELECT s.*, ct.type_id IS NOT NULL AS type_found FROM staged s LEFT JOIN ct ON ct.model = s.model),
mt AS (
  SELECT t.model, t.id, t.type_found, x.id AS sso_id
  FROM typed t LEFT JOIN app_xref x ON x.object_id = t.id AND x.content_type_id = t.content_type_id
),
c AS (
  SELECT 'staged' AS check_name, (SELECT count(*) FROM keyed) AS expected, (SELECT count(*) FROM staged) AS actual
  UNION ALL
  SELECT 'content_typed', (SELECT count(*) FROM st), (SELECT count(*) FROM st WHERE type_found)
  UNION ALL
  SELECT 'updated', (SELECT count(DISTINCT (model, id)) FROM mt WHERE sso_id IS NOT NULL),
         (SELECT count(*) FROM mt WHERE sso_id IS NOT NULL AND type_found)
  UNION ALL
  SELECT 'inserted',
         (SELECT count(*) FROM typed) - (SELECT count(DISTINCT (model, id)) FROM mt WHERE sso_id IS NOT NULL),
         (SELECT count(*) FROM mt WHERE sso_id IS NULL AND type_found)
)
SELECT check_name, expected::BIGINT AS expected, actual::BIGINT AS actual, expected = actual AS ok FROM c
"""


def xref_key_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Xref rows whose natural key is held by two or more rows."""
    return rel.xref_key_duplicates(read_table(spark, folder, "app_xref"))


XREF_KEY_DUPLICATES_SQL = """
SELECT id, object_id, content_type_id, salesforce_id, batch,
       count(*) OVER (PARTITION BY object_id, content_type_id) AS copies
FROM app_xref
QUALIFY copies > 1
"""


def xref_dangling_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Xref rows for organisations or domains whose object no longer exists."""
    return rel.xref_dangling_objects(
        read_table(spark, folder, "app_xref"),
        read_table(spark, folder, "app_content_type"),
        {
            "organisation": read_table(spark, folder, "app_organisation"),
            "domain": read_table(spark, folder, "app_domain"),
        },
    )


XREF_DANGLING_OBJECTS_SQL = """
WITH chk AS (SELECT id AS content_type_id, model FROM app_content_type WHERE model IN ('organisation', 'domain'))
SELECT x.id, x.object_id, x.content_type_id, c.model, x.salesforce_id
FROM app_xref x JOIN chk c USING (content_type_id)
WHERE (c.model = 'organisation' AND NOT EXISTS (SELECT 1 FROM app_organisation o WHERE CAST(o.id AS VARCHAR) = x.object_id))
   OR (c.model = 'domain' AND NOT EXISTS (SELECT 1 FROM app_domain d WHERE CAST(d.id AS VARCHAR) = x.object_id))
"""


def xref_stale_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Xref rows of organisations and domains whose salesforce_id does not
    name a current CRM record of that object exactly: missing, a 15-character
    or lower-cased form (with the Id it stands for), or unknown."""
    ensure_utc(spark)
    aliases = [
        rel.id_aliases(current(spark, folder, spec, keep=()).select("Id")).withColumn("_a_model", F.lit(spec.model))
        for spec in (ORGANISATION, DOMAIN)
    ]
    types = broadcast_if_small(
        read_table(spark, folder, "app_content_type")
        .where(F.col("model").isin(ORGANISATION.model, DOMAIN.model))
        .select(F.col("id").alias("content_type_id"), "model")
    )
    rows = read_table(spark, folder, "app_xref").join(types, "content_type_id", "inner")
    named = rows.join(
        aliases[0].unionByName(aliases[1]),
        (F.col("model") == F.col("_a_model")) & (F.col("salesforce_id") == F.col("alias")),
        "left",
    )
    blank = F.col("salesforce_id").isNull() | (F.trim("salesforce_id") == "")
    status = F.when(blank, F.lit("missing")).otherwise(F.coalesce(F.col("kind"), F.lit("unknown")))
    return named.select(
        "id", "object_id", "content_type_id", "model", "salesforce_id", status.alias("status"),
        F.when(~blank, F.col("resolved_id")).alias("resolved_id"),
    ).where(F.col("status") != "exact")


XREF_STALE_IDS_SQL = f"""
WITH
acc AS ({q.current('crm_account')}),
dom AS ({q.current('crm_domain')}),
al AS (
  SELECT model, alias, arg_max(kind, (-r, Id)) AS kind, arg_max(Id, (-r, Id)) AS resolved_id FROM (
    SELECT 'organisation' AS model, Id AS alias, 0 AS r, 'exact' AS kind, Id FROM acc
    UNION ALL SELECT 'organisation', left(Id, 15), 1, 'short', Id FROM acc
    UNION ALL SELECT 'organisation', lower(Id), 2, 'lower', Id FROM acc
    UNION ALL SELECT 'domain', Id, 0, 'exact', Id FROM dom
    UNION ALL SELECT 'domain', left(Id, 15), 1, 'short', Id FROM dom
    UNION ALL SELECT 'domain', lower(Id), 2, 'lower', Id FROM dom
  ) GROUP BY model, alias
),
x AS (
  SELECT x.*, c.model FROM app_xref x JOIN app_content_type c ON c.id = x.content_type_id
  WHERE c.model IN ('organisation', 'domain')
),
s AS (
  SELECT x.id, x.object_id, x.content_type_id, x.model, x.salesforce_id,
         CASE WHEN x.salesforce_id IS NULL OR trim(x.salesforce_id) = '' THEN 'missing'
              ELSE coalesce(a.kind, 'unknown') END AS status,
         CASE WHEN NOT (x.salesforce_id IS NULL OR trim(x.salesforce_id) = '') THEN a.resolved_id END AS resolved_id
  FROM x LEFT JOIN al a ON a.model = x.model AND a.alias = x.salesforce_id
)
SELECT * FROM s WHERE status <> 'exact'
"""


def xref_noncanonical_object_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the merged xref whose object_id is digits but not canonical
    decimal text (outer blanks, leading zeros), so it can never equal an
    application id; with the canonical text and whether the same content type
    has a row of that text too.  The merge takes CRM keys as typed, so such
    ids get in with a full refresh."""
    return noncanonical_object_ids(xref_upsert(spark, folder))


def noncanonical_object_ids(xref: DataFrame) -> DataFrame:
    odd = xref.withColumn("canonical_object_id", canonical_key("object_id")).where("canonical_object_id != object_id")
    held = xref.select(
        F.col("object_id").alias("canonical_object_id"), "content_type_id", F.lit(True).alias("canonical_exists")
    ).distinct()
    return odd.join(held, ["canonical_object_id", "content_type_id"], "left").select(
        "id",
        "object_id",
        "content_type_id",
        "salesforce_id",
        "canonical_object_id",
        F.coalesce("canonical_exists", F.lit(False)).alias("canonical_exists"),
    )


XREF_NONCANONICAL_OBJECT_IDS_SQL = f"""
WITH merged AS ({XREF_UPSERT_SQL}),
c AS (SELECT *, regexp_replace(trim(object_id), '^0+([0-9])', '\\1') AS canonical_object_id FROM merged
      WHERE regexp_full_match(trim(object_id), '[0-9]+'))
SELECT id, object_id, content_type_id, salesforce_id, canonical_object_id,
       EXISTS (SELECT 1 FROM merged m WHERE m.content_type_id = c.content_type_id
               AND m.object_id = c.canonical_object_id) AS canonical_exists
FROM c WHERE canonical_object_id <> object_id
"""
