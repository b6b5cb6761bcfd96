"""Small control rows (summaries, manifests, checkpoints) built on the JVM.

The rows become literals in the plan, so no Python worker is started and
nothing is shipped from the driver but the values themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _literal(value, data_type: T.DataType):
    if isinstance(data_type, T.ArrayType):
        if value is None:
            return F.lit(None).cast(data_type)
        return F.array(*[_literal(v, data_type.elementType) for v in value]).cast(data_type)
    return F.lit(value).cast(data_type)


def local_rows(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A DataFrame holding ``rows`` (tuples in schema order)."""
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    structs = [
        F.struct(*[_literal(v, f.dataType).alias(f.name) for v, f in zip(row, schema.fields)]) for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))
