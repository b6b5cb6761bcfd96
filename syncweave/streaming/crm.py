"""Syncing one entity straight from the CRM's query API, as a stream.

The sync checkpoint is the stream's offset: a stream starts where the last
committed run ended, and every batch commits its targets, the xref and the
entity's checkpoint together.  A stream that stops, at whatever point, is
started again by the same call, and neither loses nor repeats a change.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncweave.operators import change_set as cs
from syncweave.plans import runs
from syncweave.session import new_workspace
from syncweave.sources.crm_api import CrmQuerySource
from syncweave.spec import FULL_REFRESH_SINCE, EntitySpec

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def sync_from_crm(
    ctx: runs.SyncContext,
    spec: EntitySpec,
    options: dict[str, str],
    *,
    every: str | None = None,
    source: type[CrmQuerySource] = CrmQuerySource,
    before_commit: Callable[[], None] | None = None,
) -> None:
    """Apply what changed in the CRM since the entity's checkpoint.

    ``options`` are those of the ``crm_query`` source without ``entity`` and
    ``since``.  One batch is read and applied, or one after each interval
    ``every`` (such as ``"5 minutes"``) until the stream fails or is stopped.
    """
    spark = ctx.spark
    spark.dataSource.register(source)
    since = runs.checkpoint_times(ctx).get(spec.entity, FULL_REFRESH_SINCE)

    def apply(batch: DataFrame, _: int) -> None:
        # Kept, as each further use would query the CRM again.
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        end = batch.agg(F.unix_micros(F.max("queried_until"))).first()[0]
        if end is not None:
            changed = cs.normalise(batch.withColumn(spec.modified_col, F.col("queried_until")), spec)
            run_id = f"crm-{spec.entity}-{end}"
            run = runs.land(ctx, run_id, _EPOCH + dt.timedelta(microseconds=end), {spec.entity: since}, [(spec, changed)])
            runs.apply(ctx, run, checkpoint_entities=(spec.entity,), before_commit=before_commit)
        batch.unpersist()

    stream = spark.readStream.format(source.name()).options(**options, entity=spec.entity, since=since.isoformat()).load()
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", new_workspace(spark, "crm-stream"))
    writer.trigger(**({"processingTime": every} if every else {"availableNow": True})).start().awaitTermination()
