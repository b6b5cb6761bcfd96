"""Fragments for the reference SQL of the jobs (DuckDB dialect).

The reference queries state each job's result in plain SQL over the tables
registered as views under their own names; tests compare the Spark jobs with
them.  They are written the straightforward way (rank every image, then
filter), independent of how the Spark plans are built.
"""

from __future__ import annotations

ACCOUNT_ORDER = "LastModifiedDate DESC, SystemModstamp DESC, external_id__c DESC NULLS LAST, Name DESC NULLS LAST"
DOMAIN_ORDER = (
    ACCOUNT_ORDER
    + ", Organisation__c DESC NULLS LAST, Parent_domain__c DESC NULLS LAST, Public_suffix__c DESC NULLS LAST"
    + ", Organisation__r.Id DESC NULLS LAST, Organisation__r.Name DESC NULLS LAST"
)

SINCE = "TIMESTAMPTZ '2023-01-01 00:00:01+00'"
NOW = "TIMESTAMPTZ '2025-01-05 00:00:00+00'"


def ts(text: str) -> str:
    return f"TIMESTAMPTZ '{text}'"


def utc(col: str) -> str:
    """A timestamp column as naive UTC time."""
    return f"({col} AT TIME ZONE 'UTC')"


def current(table: str, visible_until: str | None = None) -> str:
    """Current image per Id of a CRM table, among rows visible at a time."""
    order = ACCOUNT_ORDER if table == "crm_account" else DOMAIN_ORDER
    where = f"WHERE SystemModstamp <= {visible_until}" if visible_until else ""
    return f"SELECT * FROM {table} {where} QUALIFY row_number() OVER (PARTITION BY Id ORDER BY {order}) = 1"


def int_key(col: str) -> str:
    """The integer key of an external id text, or NULL."""
    return f"CASE WHEN regexp_full_match(trim({col}), '[0-9]+') THEN TRY_CAST(trim({col}) AS BIGINT) END"


def lookup_ctes(since: str = SINCE, visible_until: str | None = None, since_domain: str | None = None) -> str:
    """CTEs ``lk`` (the lookup), ``staged`` and ``dedup`` (one row per model, id)."""
    since_domain = since_domain or since
    return f"""
acc AS ({current('crm_account', visible_until)}),
dom AS ({current('crm_domain', visible_until)}),
lk AS (
  SELECT external_id__c AS id, Id AS salesforce_id, 'organisation' AS model, LastModifiedDate AS lastmodifieddate
  FROM acc WHERE LastModifiedDate > {since}
  UNION ALL
  SELECT external_id__c, Id, 'domain', LastModifiedDate FROM dom WHERE LastModifiedDate > {since_domain}
),
staged AS (
  SELECT * FROM lk
  WHERE model IN ('domain', 'organisation') AND id IS NOT NULL AND id <> ''
    AND length(id) <= 255 AND length(salesforce_id) <= 255 AND length(model) <= 100
),
dedup AS (
  SELECT model, id, salesforce_id, lastmodifieddate, count(*) OVER (PARTITION BY model, id) AS candidates
  FROM staged
  QUALIFY row_number() OVER (PARTITION BY model, id ORDER BY lastmodifieddate DESC, salesforce_id DESC) = 1
),
ct AS (SELECT model, min(id) AS type_id FROM app_content_type GROUP BY model),
typed AS (
  SELECT d.*, coalesce(ct.type_id, 0) AS content_type_id, ct.type_id IS NOT NULL AS type_found
  FROM dedup d LEFT JOIN ct ON ct.model = d.model
)"""


def winners_ctes(table: str, since: str = SINCE, visible_until: str | None = None, prefix: str = "") -> str:
    """CTEs ``chg`` (change rows with key_value) and ``win`` (one per key),
    their names prefixed with ``prefix``."""
    p = prefix
    return f"""
{p}cur AS ({current(table, visible_until)}),
{p}chg AS (
  SELECT Id AS salesforce_id, external_id__c AS id, LastModifiedDate AS lastmodifieddate,
         {int_key('external_id__c')} AS key_value
  FROM {p}cur WHERE LastModifiedDate > {since}
),
{p}win AS (
  SELECT key_value, salesforce_id, lastmodifieddate FROM {p}chg WHERE key_value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY key_value ORDER BY lastmodifieddate DESC, salesforce_id DESC) = 1
)"""
