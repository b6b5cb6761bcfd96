"""Whole sync runs: extract, apply, and both under one commit.

Extract lands, per entity, the change set of records changed since the
entity's checkpoint, plus the combined id lookup, records run statistics and
a manifest.  Apply reads the landed files back with declared schemas, writes
the next state of the target buckets they change, quarantines rejected lookup
rows and reports reconciliation checks.  A run's commit marker is written last and
covers every table and the advanced checkpoint, so a run that stops before
it changes nothing that readers see, and a rerun reaches the same state.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from syncweave.functions.timefmt import epoch_text, iso_text
from syncweave.jobs.control import advanced_checkpoints, checkpoint_bounds, stored_checkpoints
from syncweave.operators import audit
from syncweave.operators import change_set as cs
from syncweave.operators import lookup as lk
from syncweave.operators import merge as mg
from syncweave.operators import relations as rel
from syncweave.plans.changes import change_set, current
from syncweave.sources.buckets import BucketedTable
from syncweave.sources.files import list_files, read_csv, write_csv
from syncweave.sources.local import local_rows
from syncweave.sources.store import CHECKPOINT_SCHEMA, RunStatsStore, RunStore, new_run_id
from syncweave.sources.tables import read_table
from syncweave.spec import (
    DOMAIN,
    FULL_REFRESH_SINCE,
    LIVE_SPECS,
    LOOKUP_SCHEMA,
    ORPHAN_ORGANISATION,
    SPECS_BY_ENTITY,
    EntitySpec,
)

# The table that a target starts from, and the column whose hash names a row's bucket.
TARGET_INPUTS = {"organisation": "app_organisation", "domain": "app_domain", "xref": "app_xref"}
TARGET_NAMES = {table: name for name, table in TARGET_INPUTS.items()}
TARGET_KEYS = {"organisation": "id", "domain": "id", "xref": "object_id"}

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("entity", T.StringType()),
        T.StructField("files", T.ArrayType(T.StringType())),
        T.StructField("join_fields", T.ArrayType(T.StringType())),
        T.StructField("update_fields", T.ArrayType(T.StringType())),
        T.StructField("null_fields", T.ArrayType(T.StringType())),
        T.StructField("lookup_file", T.StringType()),
        T.StructField("target", T.StringType()),
    ]
)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("since", T.TimestampType()),
        T.StructField("until", T.TimestampType()),
        T.StructField("records", T.LongType()),
        T.StructField("next_checked", T.TimestampType()),
    ]
)


_COUNT_SCHEMA = T.StructType([T.StructField("entity", T.StringType()), T.StructField("records", T.LongType())])


class RunInterrupted(RuntimeError):
    """A run stopped on purpose before its commit marker (``before_commit``
    hooks, a backfill's ``stop_after``)."""


@dataclass
class SyncContext:
    """Where a sync keeps its state and where its inputs come from.

    ``folder`` holds the CRM exports and the initial application tables;
    ``store`` holds landed files, target snapshots, checkpoints and commit
    markers.  Targets and checkpoints are read from the newest committed run,
    or from ``folder`` before the first one.
    """

    spark: SparkSession
    folder: str
    store_root: str
    store: RunStore = field(init=False)
    stats: RunStatsStore = field(init=False)

    def __post_init__(self) -> None:
        self.store = RunStore(self.spark, self.store_root)
        self.stats = RunStatsStore(self.spark, self.store_root)

    def checkpoints(self) -> DataFrame:
        saved = self.store.read_checkpoint()
        return saved if saved is not None else stored_checkpoints(self.spark, self.folder)

    def table(self, name: str) -> BucketedTable:
        return BucketedTable(self.store, name, TARGET_KEYS[name], read_table(self.spark, self.folder, TARGET_INPUTS[name]))

    def target(self, name: str) -> DataFrame:
        return self.table(name).rows()


@dataclass
class ExtractRun:
    run_id: str
    now: dt.datetime
    since: dict[str, dt.datetime]
    manifest: list[dict]
    lookup_path: str
    counts: dict[str, int]


def checkpoint_times(ctx: SyncContext) -> dict[str, dt.datetime]:
    """The time up to which each entity with a checkpoint is synced."""
    return checkpoint_bounds(ctx.checkpoints())


def extract(
    ctx: SyncContext,
    now: dt.datetime,
    *,
    since: dict[str, dt.datetime] | None = None,
    visible_until: dt.datetime | None | str = "now",
    specs: tuple[EntitySpec, ...] = LIVE_SPECS,
    run_id: str | None = None,
    include_orphans: bool = False,
) -> ExtractRun:
    """Land the change sets, lookup, statistics and manifest of one run.

    ``since`` defaults to the stored checkpoints.  Rows become visible at
    ``visible_until`` (the run start unless given; None means all rows).
    Nothing is committed here.
    """
    spark = ctx.spark
    run_id = run_id or new_run_id(now)
    if since is None:
        since = checkpoint_times(ctx)
    # An entity without a checkpoint starts where a full refresh does.
    since = {spec.entity: FULL_REFRESH_SINCE for spec in specs} | since
    vis = now if visible_until == "now" else visible_until
    frames = [(spec, change_set(spark, ctx.folder, spec, since[spec.entity], vis)) for spec in specs]
    if include_orphans:
        lower = since.get(ORPHAN_ORGANISATION.entity, FULL_REFRESH_SINCE)
        changed = current(spark, ctx.folder, ORPHAN_ORGANISATION, since=lower, now=vis)
        orphans = rel.find_orphans(changed, current(spark, ctx.folder, DOMAIN, now=vis))
        frames.append((ORPHAN_ORGANISATION, cs.normalise(orphans, ORPHAN_ORGANISATION)))
    run = land(ctx, run_id, now, since, frames)
    ctx.stats.write(
        local_rows(spark, list(run.counts.items()), _COUNT_SCHEMA).withColumn("as_at_datetime", epoch_text(F.lit(now)))
    )
    return run


def land(
    ctx: SyncContext,
    run_id: str,
    now: dt.datetime,
    since: dict[str, dt.datetime],
    frames: list[tuple[EntitySpec, DataFrame]],
) -> ExtractRun:
    """Land one run's change sets with their lookup and manifest.

    The manifest tells apply everything it needs: per entity the landed files,
    the target table, the fields to join on and the fields to update.
    """
    spark, store = ctx.spark, ctx.store
    landed: list[DataFrame] = []
    counts: dict[str, int] = {}
    manifest: list[dict] = []
    for spec, frame in frames:
        path = store.landing_path(run_id, spec.entity)
        # Count while landing: the run statistics come from the write itself.
        seen = Observation(f"landed_{spec.entity}_{run_id}".replace("-", "_"))
        write_csv(frame.observe(seen, F.count(F.lit(1)).alias("rows")), path)
        counts[spec.entity] = int(seen.get["rows"])
        if spec.join_fields:
            landed.append(read_csv(spark, path, cs.change_set_schema(spec)))
            manifest.append(
                {
                    "model": spec.model,
                    "entity": spec.entity,
                    "files": list_files(spark, path, ".csv"),
                    "join_fields": list(spec.join_fields),
                    "update_fields": list(spec.update_fields),
                    "null_fields": list(spec.null_fields),
                    "target": spec.target_table,
                }
            )
    lookup_path = store.landing_path(run_id, "lookup")
    if landed:
        write_csv(cs.build_lookup(landed), lookup_path)
    for m in manifest:
        m["lookup_file"] = lookup_path
    manifest_rows = [tuple(m[f.name] for f in MANIFEST_SCHEMA.fields) for m in manifest]
    local_rows(spark, manifest_rows, MANIFEST_SCHEMA).coalesce(1).write.mode("overwrite").json(
        store.landing_path(run_id, "manifest")
    )
    return ExtractRun(run_id, now, dict(since), manifest, lookup_path, counts)


def extract_summary(spark: SparkSession, run: ExtractRun, specs: tuple[EntitySpec, ...] = LIVE_SPECS) -> DataFrame:
    rows = [
        (s.entity, s.model, run.since[s.entity], run.now, run.counts[s.entity], run.now)
        for s in specs
    ]
    return local_rows(spark, rows, SUMMARY_SCHEMA)


def next_checkpoints(ctx: SyncContext, run: ExtractRun, extracted: tuple[str, ...]) -> DataFrame:
    """The stored checkpoints moved on, with a first one for entities that had none."""
    stored = ctx.checkpoints()
    started = ctx.spark.range(1).select(F.explode(F.array(*map(F.lit, extracted))).alias("entity"))
    new = started.join(stored, "entity", "left_anti").withColumn("last_checked", F.lit(run.now))
    return advanced_checkpoints(stored.unionByName(new), run.now, extracted).select(
        "entity", F.col("last_checked_after").alias("last_checked")
    )


def commit_extract(ctx: SyncContext, run: ExtractRun, extracted: tuple[str, ...]) -> None:
    """Save the advanced checkpoint and commit an extract-only run."""
    ctx.store.write_checkpoint(run.run_id, next_checkpoints(ctx, run, extracted))
    ctx.store.commit(run.run_id, ["checkpoint"], kind="extract")


@dataclass
class ApplyResult:
    run_id: str
    summary: list[tuple]
    reconcile_path: str
    rejects_path: str


APPLY_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("target", T.StringType()),
        T.StructField("rows_before", T.LongType()),
        T.StructField("rows_after", T.LongType()),
        T.StructField("updated", T.LongType()),
        T.StructField("inserted", T.LongType()),
    ]
)


def _observed(name: str, run_id: str) -> Observation:
    return Observation(f"{name}_{run_id}".replace("-", "_"))


def _rows_outside(table: BucketedTable, touched: set[int]) -> int:
    """The rows that a run leaves where they are."""
    outside = table.all_buckets() - touched
    return table.rows(outside).count() if outside else 0


def _update_target(ctx: SyncContext, run: ExtractRun, name: str, items: list[dict], null_out: bool) -> tuple[tuple, dict | None]:
    """Write the buckets of one target that its manifest entries change.

    The entries are applied in order, each by its own join and update fields.
    Returns the summary row and the new layout (None if nothing changes).
    """
    table, updates = ctx.table(name), []
    touched = table.all_buckets() if null_out else set()
    for item in items:
        changes = read_csv(ctx.spark, item["files"], cs.change_set_schema(SPECS_BY_ENTITY[item["entity"]]))
        winners = mg.winners_for(table.initial, changes, item["join_fields"], item["update_fields"]).persist(StorageLevel.MEMORY_AND_DISK)
        updates.append((item, winners))
        touched |= table.touched(winners, f"_key_{table.key}") if table.key in item["join_fields"] else table.all_buckets()
    same = _rows_outside(table, touched)
    if not touched:
        return (name, same, same, 0, 0), None
    seen, written = _observed(f"{name}_before", run.run_id), _observed(name, run.run_id)
    rows = table.rows(touched).observe(seen, F.count(F.lit(1)).alias("rows")).withColumn("_updated", F.lit(False))
    for item, winners in updates:
        if null_out:
            rows = mg.null_columns(rows, item["null_fields"])
        keys, fields = ({f: f"_key_{f}" for f in item["join_fields"]}, {f: f for f in item["update_fields"]})
        rows = mg.update_by_key(rows, winners, keys, fields)
        rows = rows.withColumn("_updated", F.col("_updated") | F.col("matched")).drop("matched")
    layout = table.write(
        run.run_id, rows.observe(written, F.count(F.lit(1)).alias("rows"), F.count_if("_updated").alias("updated")), touched
    )
    for _, winners in updates:
        winners.unpersist()
    return (name, same + seen.get["rows"], same + written.get["rows"], written.get["updated"], 0), layout


def _merge_xref(ctx: SyncContext, run: ExtractRun, rejects_path: str, reconcile_path: str) -> tuple[tuple, dict | None]:
    """Merge the landed lookup into the buckets of the xref that hold its ids.

    Also saves the rejected lookup rows, and the reconciliation of what the
    lookup asks for with what the write reports.
    """
    # The landed lookup and its deduplicated form feed the rejects, the
    # reconciliation and the merge; keep them rather than parse the CSV
    # again for each (lost partitions are recomputed from the files).
    lookup_rows = read_csv(ctx.spark, run.lookup_path, LOOKUP_SCHEMA).persist(StorageLevel.MEMORY_AND_DISK)
    types = read_table(ctx.spark, ctx.folder, "app_content_type")
    lk.lookup_rejects(lookup_rows, types).write.mode("overwrite").parquet(rejects_path)
    typed = lk.resolve_content_type(lk.latest_per_key(lk.stage_lookup(lookup_rows)), types).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    table = ctx.table("xref")
    touched = table.touched(typed, "id")
    same = _rows_outside(table, touched)
    before = table.rows(touched)
    counts, layout = {"rows": 0, "updated": 0, "inserted": 0}, None
    if touched:
        known = typed.where(F.col("type_found"))
        top = table.rows().agg(F.max("id")).first()[0]
        inserted = mg.assign_dense_ids(mg.xref_inserts(known, before), ["content_type_id", "object_id"], int(top or 0))
        merged = mg.xref_upsert(known, before, types).where("action != 'insert'")
        merged = merged.unionByName(inserted.withColumn("action", F.lit("insert")))
        written = _observed("xref", run.run_id)
        metrics = [F.count_if(F.col("action") == a).alias(name) for a, name in (("update", "updated"), ("insert", "inserted"))]
        layout = table.write(run.run_id, merged.observe(written, F.count(F.lit(1)).alias("rows"), *metrics), touched)
        counts = written.get
    audit.reconcile_counts(
        lk.keyed_lookup(lookup_rows),
        lk.resolve_content_type(lk.stage_lookup(lookup_rows), types),
        mg.match_existing(typed, before),
        {name: counts[name] for name in ("updated", "inserted")},
    ).coalesce(1).write.mode("overwrite").json(reconcile_path)
    typed.unpersist()
    lookup_rows.unpersist()
    # Each xref row appears once in the merge (the lookup side is unique per
    # key), so the rows before are the rows that were not inserted.
    rows = same + counts["rows"]
    return ("xref", rows - counts["inserted"], rows, counts["updated"], counts["inserted"]), layout


def apply(
    ctx: SyncContext,
    run: ExtractRun,
    *,
    null_out: bool = False,
    before_commit=None,
    checkpoint_entities: tuple[str, ...] | None = None,
) -> ApplyResult:
    """Apply one extract run and commit targets (and checkpoint) together.

    The run's manifest names the targets and their fields.  Only the buckets
    that hold changed keys are rewritten.  ``null_out`` first clears each
    entity's null-out columns on every target row; it is allowed only when the
    run extracted from the full-refresh point.  ``before_commit`` is called
    just before the commit marker.
    """
    store, run_id = ctx.store, run.run_id
    if null_out and any(run.since.get(m["entity"]) != FULL_REFRESH_SINCE for m in run.manifest):
        raise ValueError("null-out is allowed only for a run extracted from the full-refresh point")
    paths = store.landing_path(run_id, "reconcile"), store.landing_path(run_id, "rejects")
    if store.is_committed(run_id):
        return ApplyResult(run_id, [], *paths)
    by_target: dict[str, list[dict]] = {}
    for item in run.manifest:
        by_target.setdefault(TARGET_NAMES[item["target"]], []).append(item)
    results = {name: _update_target(ctx, run, name, items, null_out) for name, items in by_target.items()}
    results["xref"] = _merge_xref(ctx, run, paths[1], paths[0])
    tables = list(results)
    if checkpoint_entities is not None:
        store.write_checkpoint(run_id, next_checkpoints(ctx, run, checkpoint_entities))
        tables.append("checkpoint")
    if before_commit is not None:
        before_commit()
    layouts = {name: layout for name, (_, layout) in results.items() if layout}
    store.commit(run_id, tables, kind="sync", layouts=layouts)
    return ApplyResult(run_id, [summary for summary, _ in results.values()], *paths)


def apply_summary(spark: SparkSession, result: ApplyResult) -> DataFrame:
    return local_rows(spark, result.summary, APPLY_SUMMARY_SCHEMA)


def reset_checkpoints(ctx: SyncContext, since: dt.datetime, entities: tuple[str, ...]) -> None:
    """Rewind the checkpoints of ``entities`` (committed as their own run)."""
    run_id = new_run_id()
    rows = ctx.checkpoints().select("entity", "last_checked")
    known = {r["entity"] for r in rows.select("entity").collect()}
    extra = [e for e in entities if e not in known]
    if extra:
        rows = rows.unionByName(local_rows(ctx.spark, [(e, since) for e in extra], CHECKPOINT_SCHEMA))
    reset = rows.select(
        "entity",
        F.when(F.col("entity").isin(*entities), F.lit(since)).otherwise(F.col("last_checked")).alias("last_checked"),
    )
    ctx.store.write_checkpoint(run_id, reset)
    ctx.store.commit(run_id, ["checkpoint"], kind="reset")


def checkpoint_report(ctx: SyncContext) -> DataFrame:
    cps = ctx.checkpoints()
    return cps.select("entity", "last_checked", iso_text("last_checked").alias("last_checked_text"))
