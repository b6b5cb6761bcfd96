"""Jobs over the CRM exports: current records, change sets and reference checks."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncweave.jobs import sqlparts as q
from syncweave.jobs.params import as_utc
from syncweave.operators import change_set as cs
from syncweave.operators import relations as rel
from syncweave.plans.changes import change_set, current, lookup
from syncweave.session import ensure_utc
from syncweave.sources.tables import read_table
from syncweave.spec import DEFAULT_NOW, DOMAIN, FULL_REFRESH_SINCE, ORGANISATION, ORPHAN_ORGANISATION


def entity_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Each CRM object as a table of current records, with its image count."""
    ensure_utc(spark)
    acc = current(spark, folder, ORGANISATION, count_images=True).select(
        F.lit("Account").alias("object"),
        "Id",
        "Name",
        "external_id__c",
        F.lit(None).cast("string").alias("Organisation__c"),
        F.lit(None).cast("string").alias("Parent_domain__c"),
        F.lit(None).cast("string").alias("Public_suffix__c"),
        "LastModifiedDate",
        "images",
    )
    dom = current(spark, folder, DOMAIN, count_images=True).select(
        F.lit("Domain__c").alias("object"),
        "Id",
        "Name",
        "external_id__c",
        "Organisation__c",
        "Parent_domain__c",
        "Public_suffix__c",
        "LastModifiedDate",
        "images",
    )
    return acc.unionByName(dom)


ENTITY_SCAN_SQL = f"""
WITH
acc AS ({q.current('crm_account')}),
dom AS ({q.current('crm_domain')}),
acc_n AS (SELECT Id, count(*) AS images FROM (SELECT DISTINCT * FROM crm_account) GROUP BY Id),
dom_n AS (SELECT Id, count(*) AS images FROM (SELECT DISTINCT * FROM crm_domain) GROUP BY Id)
SELECT 'Account' AS object, a.Id, a.Name, a.external_id__c, NULL::VARCHAR AS Organisation__c,
       NULL::VARCHAR AS Parent_domain__c, NULL::VARCHAR AS Public_suffix__c,
       {q.utc('a.LastModifiedDate')} AS LastModifiedDate, n.images
FROM acc a JOIN acc_n n USING (Id)
UNION ALL
SELECT 'Domain__c', d.Id, d.Name, d.external_id__c, d.Organisation__c, d.Parent_domain__c, d.Public_suffix__c,
       {q.utc('d.LastModifiedDate')}, n.images
FROM dom d JOIN dom_n n USING (Id)
"""


def account_change_set(
    spark: SparkSession, folder: str, since: dt.datetime | str = FULL_REFRESH_SINCE, now: dt.datetime | str = DEFAULT_NOW
) -> DataFrame:
    """Normalised account change set: records changed strictly after ``since``."""
    ensure_utc(spark)
    return change_set(spark, folder, ORGANISATION, as_utc(since), as_utc(now))


ACCOUNT_CHANGE_SET_SQL = f"""
WITH cur AS ({q.current('crm_account', q.NOW)})
SELECT Id AS salesforce_id, Name AS name, external_id__c AS id, 'organisation' AS model,
       {q.utc('LastModifiedDate')} AS lastmodifieddate
FROM cur WHERE LastModifiedDate > {q.SINCE}
"""


def domain_change_set(
    spark: SparkSession, folder: str, since: dt.datetime | str = FULL_REFRESH_SINCE, now: dt.datetime | str = DEFAULT_NOW
) -> DataFrame:
    """Normalised domain change set, its owner reference flattened."""
    ensure_utc(spark)
    return change_set(spark, folder, DOMAIN, as_utc(since), as_utc(now))


DOMAIN_CHANGE_SET_SQL = f"""
WITH cur AS ({q.current('crm_domain', q.NOW)})
SELECT Id AS salesforce_id, Name AS name, Organisation__c AS organisation__c, Parent_domain__c AS parent_domain__c,
       Public_suffix__c AS public_suffix__c, Organisation__r.Id AS organisation__r_id,
       Organisation__r.Name AS organisation__r_name, external_id__c AS id, 'domain' AS model,
       {q.utc('LastModifiedDate')} AS lastmodifieddate
FROM cur WHERE LastModifiedDate > {q.SINCE}
"""


def _triples(spark: SparkSession, folder: str, **window) -> DataFrame:
    parts = [
        current(spark, folder, spec, keep=(), **window).select(
            F.lit(spec.model).alias("model"),
            F.col("Id").alias("salesforce_id"),
            F.col("external_id__c").alias("id"),
            F.col("LastModifiedDate").alias("lastmodifieddate"),
            F.col("SystemModstamp"),
        )
        for spec in (ORGANISATION, DOMAIN)
    ]
    return reduce(DataFrame.unionByName, parts)


def changed_between(
    spark: SparkSession,
    folder: str,
    since: dt.datetime | str = FULL_REFRESH_SINCE,
    until: dt.datetime | str = "2023-03-01T00:00:01Z",
) -> DataFrame:
    """Records changed in the half-open window (since, until], as an extract
    starting at ``until`` would see them."""
    ensure_utc(spark)
    s, u = as_utc(since), as_utc(until)
    return _triples(spark, folder, since=s, until=u, now=u).drop("SystemModstamp")


CHANGED_BETWEEN_SQL = f"""
WITH
acc AS ({q.current('crm_account', q.ts('2023-03-01 00:00:01+00'))}),
dom AS ({q.current('crm_domain', q.ts('2023-03-01 00:00:01+00'))}),
u AS (
  SELECT 'organisation' AS model, Id, external_id__c, LastModifiedDate FROM acc
  UNION ALL SELECT 'domain', Id, external_id__c, LastModifiedDate FROM dom
)
SELECT model, Id AS salesforce_id, external_id__c AS id, {q.utc('LastModifiedDate')} AS lastmodifieddate
FROM u WHERE LastModifiedDate > {q.SINCE} AND LastModifiedDate <= {q.ts('2023-03-01 00:00:01+00')}
"""


def late_change_overlap(
    spark: SparkSession,
    folder: str,
    t1: dt.datetime | str = "2024-11-01T00:00:00Z",
    t2: dt.datetime | str = "2024-12-01T00:00:00Z",
    overlap_seconds: float = 2.0,
) -> DataFrame:
    """A second run that re-reads a short overlap before the previous run
    start, catching images that became visible only after that run."""
    ensure_utc(spark)
    prev, this = as_utc(t1), as_utc(t2)
    since = prev - dt.timedelta(seconds=overlap_seconds)
    rows = _triples(spark, folder, since=since, now=this)
    return rows.select(
        "model", "salesforce_id", "id", "lastmodifieddate", (F.col("lastmodifieddate") <= F.lit(prev)).alias("overlap_only")
    )


LATE_CHANGE_OVERLAP_SQL = f"""
WITH
acc AS ({q.current('crm_account', q.ts('2024-12-01 00:00:00+00'))}),
dom AS ({q.current('crm_domain', q.ts('2024-12-01 00:00:00+00'))}),
u AS (
  SELECT 'organisation' AS model, Id, external_id__c, LastModifiedDate FROM acc
  UNION ALL SELECT 'domain', Id, external_id__c, LastModifiedDate FROM dom
)
SELECT model, Id AS salesforce_id, external_id__c AS id, {q.utc('LastModifiedDate')} AS lastmodifieddate,
       LastModifiedDate <= {q.ts('2024-11-01 00:00:00+00')} AS overlap_only
FROM u WHERE LastModifiedDate > {q.ts('2024-10-31 23:59:58+00')}
"""


def build_lookup(spark: SparkSession, folder: str, since: dt.datetime | str = FULL_REFRESH_SINCE) -> DataFrame:
    """The id triples of both change sets, duplicates and null keys kept."""
    ensure_utc(spark)
    s = as_utc(since)
    return lookup(spark, folder, s)


BUILD_LOOKUP_SQL = f"""
WITH
acc AS ({q.current('crm_account')}),
dom AS ({q.current('crm_domain')})
SELECT external_id__c AS id, Id AS salesforce_id, 'organisation' AS model, {q.utc('LastModifiedDate')} AS lastmodifieddate
FROM acc WHERE LastModifiedDate > {q.SINCE}
UNION ALL
SELECT external_id__c, Id, 'domain', {q.utc('LastModifiedDate')} FROM dom WHERE LastModifiedDate > {q.SINCE}
"""


def attach_parent(spark: SparkSession, folder: str) -> DataFrame:
    """Each current domain with its owning account's Id and current name,
    looked up among all accounts."""
    ensure_utc(spark)
    domains = current(spark, folder, DOMAIN, keep=("Organisation__c",))
    hot = rel.hot_owners(read_table(spark, folder, DOMAIN.source_table))
    return rel.attach_parent(domains, current(spark, folder, ORGANISATION, keep=()), hot)


ATTACH_PARENT_SQL = f"""
WITH
acc AS ({q.current('crm_account')}),
dom AS ({q.current('crm_domain')})
SELECT d.Id AS salesforce_id, d.Organisation__c AS organisation__c, a.Id AS organisation__r_id,
       a.Name AS organisation__r_name
FROM dom d LEFT JOIN acc a ON a.Id = d.Organisation__c
"""


def find_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that no current domain references as its organisation."""
    ensure_utc(spark)
    orphans = rel.find_orphans(
        current(spark, folder, ORGANISATION, keep=()), current(spark, folder, DOMAIN, keep=("Organisation__c",))
    )
    return orphans.select(
        F.col("Id").alias("salesforce_id"),
        F.col("Name").alias("name"),
        F.col("external_id__c").alias("object_id"),
        F.col("LastModifiedDate").alias("lastmodifieddate"),
    )


FIND_ORPHANS_SQL = f"""
WITH
acc AS ({q.current('crm_account')}),
dom AS ({q.current('crm_domain')})
SELECT Id AS salesforce_id, Name AS name, external_id__c AS object_id, {q.utc('LastModifiedDate')} AS lastmodifieddate
FROM acc a WHERE NOT EXISTS (SELECT 1 FROM dom d WHERE d.Organisation__c = a.Id)
"""


def orphan_change_set(
    spark: SparkSession, folder: str, since: dt.datetime | str = FULL_REFRESH_SINCE, now: dt.datetime | None = None
) -> DataFrame:
    """Changed accounts that no domain references, as the orphan entity's
    change set (model 'orphan', key renamed to object_id)."""
    ensure_utc(spark)
    spec = ORPHAN_ORGANISATION
    changed = current(spark, folder, spec, since=as_utc(since), now=now, keep=())
    orphans = rel.find_orphans(changed, current(spark, folder, DOMAIN, now=now, keep=("Organisation__c",)))
    return cs.normalise(orphans, spec)


ORPHAN_EXTRACT_SQL = f"""
WITH
acc AS ({q.current('crm_account')}),
dom AS ({q.current('crm_domain')})
SELECT Id AS salesforce_id, Name AS name, external_id__c AS object_id, 'orphan' AS model,
       {q.utc('LastModifiedDate')} AS lastmodifieddate
FROM acc a WHERE LastModifiedDate > {q.SINCE}
  AND NOT EXISTS (SELECT 1 FROM dom d WHERE d.Organisation__c = a.Id)
"""


def domains_without_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Current domains whose organisation reference is empty or names no account."""
    ensure_utc(spark)
    accounts = current(spark, folder, ORGANISATION, keep=()).select("Id")
    hot = rel.hot_owners(read_table(spark, folder, DOMAIN.source_table))
    found = rel.domains_without_owner(current(spark, folder, DOMAIN, keep=("Organisation__c",)), accounts, hot)
    return found.select(
        F.col("Id").alias("salesforce_id"),
        F.col("Name").alias("name"),
        F.col("Organisation__c").alias("organisation__c"),
        "reason",
        F.col("LastModifiedDate").alias("lastmodifieddate"),
    )


DOMAINS_WITHOUT_OWNER_SQL = f"""
WITH dom AS ({q.current('crm_domain')})
SELECT Id AS salesforce_id, Name AS name, Organisation__c AS organisation__c,
       CASE WHEN Organisation__c IS NULL THEN 'none' ELSE 'unknown' END AS reason,
       {q.utc('LastModifiedDate')} AS lastmodifieddate
FROM dom d
WHERE Organisation__c IS NULL OR NOT EXISTS (SELECT 1 FROM crm_account a WHERE a.Id = d.Organisation__c)
"""


def unkeyed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records the sync cannot key: no external id, or not an integer key."""
    ensure_utc(spark)
    parts = [
        rel.unkeyed_records(current(spark, folder, spec, keep=())).select(
            F.lit(spec.model).alias("model"),
            F.col("Id").alias("salesforce_id"),
            "external_id__c",
            "reason",
            F.col("LastModifiedDate").alias("lastmodifieddate"),
        )
        for spec in (ORGANISATION, DOMAIN)
    ]
    return reduce(DataFrame.unionByName, parts)


UNKEYED_RECORDS_SQL = f"""
WITH
acc AS ({q.current('crm_account')}),
dom AS ({q.current('crm_domain')}),
u AS (
  SELECT 'organisation' AS model, Id, external_id__c, LastModifiedDate FROM acc
  UNION ALL SELECT 'domain', Id, external_id__c, LastModifiedDate FROM dom
),
r AS (
  SELECT *, CASE WHEN external_id__c IS NULL OR trim(external_id__c) = '' THEN 'missing'
                 WHEN {q.int_key('external_id__c')} IS NULL THEN 'bad_key' END AS reason
  FROM u
)
SELECT model, Id AS salesforce_id, external_id__c, reason, {q.utc('LastModifiedDate')} AS lastmodifieddate
FROM r WHERE reason IS NOT NULL
"""


def external_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Records of one entity claiming the same application key, with the
    record the latest-wins rule keeps."""
    ensure_utc(spark)
    parts = [rel.external_id_conflicts(current(spark, folder, spec, keep=()), spec.model) for spec in (ORGANISATION, DOMAIN)]
    return reduce(DataFrame.unionByName, parts)


EXTERNAL_ID_CONFLICTS_SQL = f"""
WITH
acc AS ({q.current('crm_account')}),
dom AS ({q.current('crm_domain')}),
u AS (
  SELECT 'organisation' AS model, Id, external_id__c, LastModifiedDate, {q.int_key('external_id__c')} AS key_value FROM acc
  UNION ALL
  SELECT 'domain', Id, external_id__c, LastModifiedDate, {q.int_key('external_id__c')} FROM dom
),
k AS (
  SELECT *, count(*) OVER (PARTITION BY model, key_value) AS n,
         row_number() OVER (PARTITION BY model, key_value ORDER BY LastModifiedDate DESC, Id DESC) AS rk
  FROM u WHERE key_value IS NOT NULL
)
SELECT model, key_value, Id AS salesforce_id, external_id__c, {q.utc('LastModifiedDate')} AS lastmodifieddate,
       rk = 1 AS winner
FROM k WHERE n > 1
"""
