"""Jobs about the organisations that own domains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncweave.functions.keys import integer_key
from syncweave.jobs import sqlparts as q
from syncweave.jobs.runs import sync_context
from syncweave.operators.change_set import change_set_schema
from syncweave.operators.hierarchy import nearest_value
from syncweave.operators.joins import broadcast_if_small, skew_aware_join
from syncweave.operators.relations import hot_owners
from syncweave.plans import runs
from syncweave.plans.changes import current
from syncweave.session import ensure_utc
from syncweave.sources.files import read_csv
from syncweave.sources.tables import read_table
from syncweave.spec import DEFAULT_NOW, DOMAIN, DOMAIN_OWNER, FULL_REFRESH_SINCE, ORGANISATION


def _accounts(spark: SparkSession, folder: str) -> DataFrame:
    return current(spark, folder, ORGANISATION).select(F.col("Id").alias("_owner"), F.col("Name").alias("owner_name"))


def effective_domain_owner(spark: SparkSession, folder: str) -> DataFrame:
    """The organisation responsible for every CRM domain: its own owner, or
    that of the nearest parent domain whose owner is an account.  ``source_id``
    is the domain that supplied it, ``levels`` the parents climbed; without an
    owner (no parent left, or parents in a circle) all four are null."""
    ensure_utc(spark)
    domains = current(spark, folder, DOMAIN, keep=("Organisation__c", "Parent_domain__c"))
    hot = hot_owners(read_table(spark, folder, "crm_domain"))
    owned = skew_aware_join(domains, _accounts(spark, folder), "Organisation__c", "_owner", "left", hot)
    owner = F.when(F.col("_owner").isNotNull(), F.struct(F.col("_owner").alias("owner_id"), "owner_name"))
    found = nearest_value(owned.select(F.col("Id").alias("id"), F.col("Parent_domain__c").alias("parent"), owner.alias("value")))
    return domains.select(F.col("Id").alias("id")).join(found, "id", "left").select(
        F.col("id").alias("salesforce_id"), "value.owner_id", "value.owner_name", "source_id", "levels"
    )


EFFECTIVE_DOMAIN_OWNER_SQL = f"""
WITH RECURSIVE
acc AS ({q.current('crm_account')}),
dom AS ({q.current('crm_domain')}),
own AS (
  SELECT d.Id, d.Parent_domain__c AS parent, a.Id AS owner_id, a.Name AS owner_name
  FROM dom d LEFT JOIN acc a ON a.Id = d.Organisation__c
),
walk AS (
  SELECT Id AS start, Id AS at, parent, owner_id, owner_name, 0 AS levels, [Id] AS met FROM own
  UNION ALL
  SELECT w.start, o.Id, o.parent, o.owner_id, o.owner_name, w.levels + 1, list_append(w.met, o.Id)
  FROM walk w JOIN own o ON o.Id = w.parent
  WHERE w.owner_id IS NULL AND NOT list_contains(w.met, o.Id)
)
SELECT d.Id AS salesforce_id, w.owner_id, w.owner_name, w.at AS source_id, w.levels::INTEGER AS levels
FROM dom d LEFT JOIN walk w ON w.start = d.Id AND w.owner_id IS NOT NULL
"""


def owner_sync_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per owning organisation (null included), how far its CRM domains got in
    the sync: with a usable key, known to the application, stored there with
    their CRM id, and linked by an xref row.  Each domain counts once at most."""
    ensure_utc(spark)
    key = integer_key("external_id__c")
    domains = current(spark, folder, DOMAIN, keep=("Organisation__c",)).select(
        "Id", F.col("Organisation__c").alias("owner_id"), key.alias("key"), key.cast("string").alias("key_text")
    )
    stored = read_table(spark, folder, "app_domain").select(F.col("id").alias("_app_id"), F.col("salesforce_id").alias("_stored"))
    types = read_table(spark, folder, "app_content_type").where("model = 'domain'").select(F.col("id").alias("content_type_id"))
    links = read_table(spark, folder, "app_xref").join(broadcast_if_small(types), "content_type_id", "left_semi")
    links = links.select(F.col("object_id").alias("key_text"), F.col("salesforce_id").alias("Id"), F.lit(True).alias("_linked")).distinct()
    joined = domains.join(stored, F.col("key") == F.col("_app_id"), "left").join(links, ["key_text", "Id"], "left")
    counts = joined.groupBy("owner_id").agg(
        F.count(F.lit(1)).alias("domains"),
        F.count("key").alias("keyed"),
        F.count("_app_id").alias("in_application"),
        F.count_if(F.col("_stored") == F.col("Id")).alias("synced"),
        F.count("_linked").alias("linked"),
    )
    return counts.join(_accounts(spark, folder), F.col("owner_id") == F.col("_owner"), "left").select(
        "owner_id", "owner_name", "domains", "keyed", "in_application", "synced", "linked"
    )


OWNER_SYNC_COVERAGE_SQL = f"""
WITH
acc AS ({q.current('crm_account')}),
dom AS ({q.current('crm_domain')}),
keyed AS (SELECT Id, Organisation__c AS owner_id, {q.int_key('external_id__c')} AS key FROM dom)
SELECT k.owner_id, (SELECT Name FROM acc WHERE acc.Id = k.owner_id) AS owner_name, count(*) AS domains, count(k.key) AS keyed,
       count(a.id) AS in_application, count(*) FILTER (a.salesforce_id = k.Id) AS synced,
       count(*) FILTER (EXISTS (
         SELECT 1 FROM app_xref x JOIN app_content_type c ON c.id = x.content_type_id AND c.model = 'domain'
         WHERE x.object_id = k.key::VARCHAR AND x.salesforce_id = k.Id)) AS linked
FROM keyed k LEFT JOIN app_domain a ON a.id = k.key
GROUP BY k.owner_id
"""


def domain_owner_sync(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Sync the owning organisation of every application domain from the CRM.

    An entity of its own reads the owners; its manifest says that they update
    ``salesforce_organisation_id``.  ``matched`` marks domains that a changed
    CRM record names; a record without an owner clears theirs."""
    ctx = sync_context(spark, folder, store_root)
    since = {DOMAIN_OWNER.entity: FULL_REFRESH_SINCE}
    run = runs.extract(ctx, DEFAULT_NOW, since=since, visible_until=None, specs=(DOMAIN_OWNER,))
    runs.apply(ctx, run, checkpoint_entities=(DOMAIN_OWNER.entity,))
    landed = read_csv(spark, run.manifest[0]["files"], change_set_schema(DOMAIN_OWNER))
    keys = landed.select(integer_key("id").alias("id"), F.lit(True).alias("matched")).where("id IS NOT NULL").distinct()
    domains = ctx.target("domain").join(keys, "id", "left")
    return domains.withColumn("matched", F.coalesce("matched", F.lit(False)))


DOMAIN_OWNER_SYNC_SQL = f"""
WITH
cur AS ({q.current('crm_domain')}),
keyed AS (SELECT *, {q.int_key('external_id__c')} AS key FROM cur WHERE LastModifiedDate > {q.SINCE}),
win AS (SELECT * FROM keyed WHERE key IS NOT NULL QUALIFY row_number() OVER (PARTITION BY key ORDER BY LastModifiedDate DESC, Id DESC) = 1)
SELECT a.id, a.name, a.salesforce_id,
       CASE WHEN w.key IS NULL THEN a.salesforce_organisation_id ELSE w.Organisation__c END AS salesforce_organisation_id,
       w.key IS NOT NULL AS matched
FROM app_domain a LEFT JOIN win w ON w.key = a.id
"""
