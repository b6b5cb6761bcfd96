"""Entity specifications and the declared schemas of every table the sync touches.

An entity spec says which CRM object an entity reads, which fields it selects,
how the fields are renamed on the way out, and which target columns a keyed
merge joins on, updates and (on a full refresh) clears.  Every scan uses the
schemas below, so no job ever depends on inferred types.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import types as T

UTC = dt.timezone.utc

# The checkpoint a full refresh rewinds every entity to, and the default
# lower bound of the change-set jobs.
FULL_REFRESH_SINCE = dt.datetime(2023, 1, 1, 0, 0, 1, tzinfo=UTC)
FULL_REFRESH_SINCE_TEXT = "2023-01-01T00:00:01.000000+00:00"

# Default run start used by jobs that take a "now" parameter.
DEFAULT_NOW = dt.datetime(2025, 1, 5, 0, 0, 0, tzinfo=UTC)

# Models the xref merge accepts from the lookup.
XREF_MODELS = ("domain", "organisation")

# Declared column limits of the lookup staging table.
MAX_ID_LENGTH = 255
MAX_MODEL_LENGTH = 100

ORGANISATION_REF = T.StructType(
    [T.StructField("Id", T.StringType()), T.StructField("Name", T.StringType())]
)

CRM_ACCOUNT_SCHEMA = T.StructType(
    [
        T.StructField("Id", T.StringType()),
        T.StructField("Name", T.StringType()),
        T.StructField("external_id__c", T.StringType()),
        T.StructField("LastModifiedDate", T.TimestampType()),
        T.StructField("SystemModstamp", T.TimestampType()),
    ]
)

CRM_DOMAIN_SCHEMA = T.StructType(
    [
        T.StructField("Id", T.StringType()),
        T.StructField("Name", T.StringType()),
        T.StructField("Organisation__c", T.StringType()),
        T.StructField("Parent_domain__c", T.StringType()),
        T.StructField("Public_suffix__c", T.StringType()),
        T.StructField("Organisation__r", ORGANISATION_REF),
        T.StructField("external_id__c", T.StringType()),
        T.StructField("LastModifiedDate", T.TimestampType()),
        T.StructField("SystemModstamp", T.TimestampType()),
    ]
)

CRM_API_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("file_key", T.StringType()),
        T.StructField("entity", T.StringType()),
        T.StructField("request_url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

APP_ORGANISATION_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("salesforce_id", T.StringType()),
    ]
)

APP_DOMAIN_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("salesforce_id", T.StringType()),
        T.StructField("salesforce_organisation_id", T.StringType()),
    ]
)

APP_XREF_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("object_id", T.StringType()),
        T.StructField("content_type_id", T.IntegerType()),
        T.StructField("salesforce_id", T.StringType()),
        T.StructField("batch", T.StringType()),
    ]
)

APP_CONTENT_TYPE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("app_label", T.StringType()),
        T.StructField("model", T.StringType()),
    ]
)

SYNC_CHECKPOINT_SCHEMA = T.StructType(
    [T.StructField("entity", T.StringType()), T.StructField("last_checked", T.StringType())]
)

SYNC_RUN_STATS_SCHEMA = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("as_at_datetime", T.StringType()),
        T.StructField("records", T.LongType()),
    ]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "crm_account": CRM_ACCOUNT_SCHEMA,
    "crm_domain": CRM_DOMAIN_SCHEMA,
    "crm_api_pages": CRM_API_PAGES_SCHEMA,
    "app_organisation": APP_ORGANISATION_SCHEMA,
    "app_domain": APP_DOMAIN_SCHEMA,
    "app_xref": APP_XREF_SCHEMA,
    "app_content_type": APP_CONTENT_TYPE_SCHEMA,
    "sync_checkpoint": SYNC_CHECKPOINT_SCHEMA,
    "sync_run_stats": SYNC_RUN_STATS_SCHEMA,
}

# Landed id lookup: one row per changed record of every entity.
LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("salesforce_id", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("lastmodifieddate", T.TimestampType()),
    ]
)


@dataclass(frozen=True)
class EntitySpec:
    """What one synchronised entity reads, how it is normalised and merged.

    ``entity`` keys checkpoints and run statistics; ``model`` names the
    target table and its content type.  ``fields`` are the CRM fields the
    extract selects (nested references are flattened with ``__r_`` names),
    ``renames`` is applied all at once after lower-casing.
    """

    entity: str
    model: str
    source_table: str
    crm_object: str
    schema: T.StructType
    fields: tuple[str, ...]
    renames: dict[str, str] = field(default_factory=dict)
    modified_col: str = "LastModifiedDate"
    visible_col: str = "SystemModstamp"
    join_fields: tuple[str, ...] = ("id",)
    update_fields: tuple[str, ...] = ("salesforce_id",)
    null_fields: tuple[str, ...] = ()
    target_table: str | None = None


# Both live entities rename the CRM's own id to salesforce_id and the
# application key typed into the CRM to id.
KEY_RENAMES = {"external_id__c": "id", "id": "salesforce_id"}

ORGANISATION = EntitySpec(
    entity="organisation",
    model="organisation",
    source_table="crm_account",
    crm_object="Account",
    schema=CRM_ACCOUNT_SCHEMA,
    fields=("Id", "Name", "external_id__c"),
    renames=KEY_RENAMES,
    null_fields=("salesforce_id",),
    target_table="app_organisation",
)

DOMAIN = EntitySpec(
    entity="domainRelation",
    model="domain",
    source_table="crm_domain",
    crm_object="Domain__c",
    schema=CRM_DOMAIN_SCHEMA,
    fields=(
        "Id",
        "Name",
        "Organisation__c",
        "Parent_domain__c",
        "Public_suffix__c",
        "Organisation__r.Id",
        "Organisation__r.Name",
        "external_id__c",
    ),
    renames=KEY_RENAMES,
    null_fields=("salesforce_id", "salesforce_organisation_id"),
    target_table="app_domain",
)

# Dormant entity: accounts no domain references, keyed by object_id.
ORPHAN_ORGANISATION = EntitySpec(
    entity="orphanOrganisation",
    model="orphan",
    source_table="crm_account",
    crm_object="Account",
    schema=CRM_ACCOUNT_SCHEMA,
    fields=("Id", "Name", "external_id__c"),
    renames={"external_id__c": "object_id", "id": "salesforce_id"},
    join_fields=(),
    update_fields=(),
)

# Added entity: the organisation that owns a domain, kept in the domain's own table.
DOMAIN_OWNER = EntitySpec(
    entity="domainOwner",
    model="domainOwner",
    source_table="crm_domain",
    crm_object="Domain__c",
    schema=CRM_DOMAIN_SCHEMA,
    fields=("Id", "Name", "Organisation__c", "external_id__c"),
    renames=KEY_RENAMES | {"organisation__c": "salesforce_organisation_id"},
    update_fields=("salesforce_organisation_id",),
    null_fields=("salesforce_organisation_id",),
    target_table="app_domain",
)

LIVE_SPECS: tuple[EntitySpec, ...] = (ORGANISATION, DOMAIN)
SPECS_BY_ENTITY = {s.entity: s for s in (ORGANISATION, DOMAIN, DOMAIN_OWNER, ORPHAN_ORGANISATION)}
SPECS_BY_MODEL = {s.model: s for s in (ORGANISATION, DOMAIN)}
