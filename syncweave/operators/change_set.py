"""Normalising current images into change sets, and the combined id lookup.

A change set keeps the spec's fields, flattens nested references
(``Organisation__r.Id`` becomes ``organisation__r_id``), lower-cases every
name and then applies the spec's renames all at once, so ``external_id__c``
becomes ``id`` while the CRM's own ``id`` becomes ``salesforce_id``.  The
renames are one ``select``: chained renames would turn the new ``id`` into a
second ``salesforce_id``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from syncweave.spec import LOOKUP_SCHEMA, EntitySpec


def output_name(field: str, spec: EntitySpec) -> str:
    name = field.lower().replace(".", "_")
    return spec.renames.get(name, name)


def change_set_schema(spec: EntitySpec) -> T.StructType:
    """Declared schema of a landed change set (all fields land as text)."""
    fields = [T.StructField(output_name(f, spec), T.StringType()) for f in spec.fields]
    fields += [
        T.StructField("model", T.StringType()),
        T.StructField("lastmodifieddate", T.TimestampType()),
    ]
    return T.StructType(fields)


def normalise(current: DataFrame, spec: EntitySpec, fields: tuple[str, ...] | None = None) -> DataFrame:
    """Current images to the spec's change-set columns, tagged with its model.

    Values are copied unchanged: no trimming, case and Unicode kept, nulls
    stay null.  ``lastmodifieddate`` is carried so that later steps can let
    the latest change win.  ``fields`` narrows the spec's fields.
    """
    cols = [F.col(f).alias(output_name(f, spec)) for f in (fields or spec.fields)]
    cols += [F.lit(spec.model).alias("model"), F.col(spec.modified_col).alias("lastmodifieddate")]
    return current.select(*cols)


def lookup_triples(change_set: DataFrame) -> DataFrame:
    """A change set narrowed to the lookup columns."""
    return change_set.select(*[F.col(f.name).cast(f.dataType) for f in LOOKUP_SCHEMA.fields])


def build_lookup(change_sets: list[DataFrame]) -> DataFrame:
    """Union the id triples of every change set, keeping duplicates and null keys."""
    return reduce(DataFrame.unionByName, [lookup_triples(cs) for cs in change_sets])
