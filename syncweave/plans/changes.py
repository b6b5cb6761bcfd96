"""Plan builders shared by the jobs: change sets, the lookup and its staging.

Each builder returns a lazy DataFrame; nothing here runs an action, so the
time filters and column selections reach the Parquet scans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncweave.operators import change_set as cs
from syncweave.operators import lookup as lk
from syncweave.operators.current import current_images
from syncweave.sources.tables import read_table
from syncweave.spec import FULL_REFRESH_SINCE, LIVE_SPECS, EntitySpec


def crm_rows(spark: SparkSession, folder: str, spec: EntitySpec) -> DataFrame:
    return read_table(spark, folder, spec.source_table)


def current(
    spark: SparkSession,
    folder: str,
    spec: EntitySpec,
    *,
    since: dt.datetime | None = None,
    until: dt.datetime | None = None,
    now: dt.datetime | None = None,
    count_images: bool = False,
    keep: tuple[str, ...] | None = None,
) -> DataFrame:
    """Current images of one CRM object, optionally only changed records."""
    return current_images(
        crm_rows(spark, folder, spec),
        spec,
        visible_until=now,
        changed_since=since,
        changed_until=until,
        count_images=count_images,
        keep=keep,
    )


def change_set(
    spark: SparkSession,
    folder: str,
    spec: EntitySpec,
    since: dt.datetime = FULL_REFRESH_SINCE,
    now: dt.datetime | None = None,
    until: dt.datetime | None = None,
) -> DataFrame:
    """Normalised change set of one entity: records changed in (since, until]."""
    return cs.normalise(current(spark, folder, spec, since=since, until=until, now=now), spec)


def change_sets(
    spark: SparkSession,
    folder: str,
    since: dt.datetime = FULL_REFRESH_SINCE,
    now: dt.datetime | None = None,
    specs: tuple[EntitySpec, ...] = LIVE_SPECS,
) -> dict[str, DataFrame]:
    return {s.entity: change_set(spark, folder, s, since, now) for s in specs}


def lookup(
    spark: SparkSession,
    folder: str,
    since: dt.datetime = FULL_REFRESH_SINCE,
    now: dt.datetime | None = None,
) -> DataFrame:
    """The combined id lookup of both live entities.

    Built from images narrowed to the key columns, so the scans skip the
    fields only a full change set needs.
    """
    narrowed = [
        cs.normalise(current(spark, folder, s, since=since, now=now, keep=("external_id__c",)), s, ("Id", "external_id__c"))
        for s in LIVE_SPECS
    ]
    return cs.build_lookup(narrowed)


def typed_lookup(lookup_rows: DataFrame, content_types: DataFrame) -> DataFrame:
    """Staged, deduplicated lookup rows with their content type resolved."""
    deduped = lk.latest_per_key(lk.stage_lookup(lookup_rows))
    return lk.resolve_content_type(deduped, content_types)


def mergeable(typed: DataFrame) -> DataFrame:
    """Typed lookup rows the xref merge takes: unknown models stay out."""
    return typed.where(F.col("type_found"))
