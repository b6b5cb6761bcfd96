"""Current record images.

A CRM export holds one row per record image an extract saw: a record's Id
recurs once per change, and overlapping extracts repeat rows exactly.  The
current image of an Id is its row with the greatest LastModifiedDate, then
SystemModstamp, then external_id__c, then Name, then the remaining fields,
nulls lowest and text by code point.

It is computed as ``max(struct(...))`` per Id rather than a ranking window:
the aggregate combines map-side, so repeats and older images are folded
before the shuffle, and a record with very many images never has to be
buffered and sorted in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncweave.spec import EntitySpec

_IMAGE = "_image"


def image_order(columns: list[str], spec: EntitySpec) -> list[str]:
    """Columns in the order that decides which image is current."""
    first = [spec.modified_col, spec.visible_col, "external_id__c", "Name"]
    return [c for c in first if c in columns] + [c for c in columns if c not in first and c != "Id"]


def visible(df: DataFrame, spec: EntitySpec, until: dt.datetime | None) -> DataFrame:
    """Rows an extract starting at ``until`` could see."""
    if until is None:
        return df
    return df.where(F.col(spec.visible_col) <= F.lit(until))


def current_images(
    df: DataFrame,
    spec: EntitySpec,
    *,
    visible_until: dt.datetime | None = None,
    changed_since: dt.datetime | None = None,
    changed_until: dt.datetime | None = None,
    count_images: bool = False,
    keep: tuple[str, ...] | None = None,
) -> DataFrame:
    """One row per Id: its current image among the visible rows.

    ``changed_since`` keeps only records whose current image was modified
    strictly after it.  The filter is applied *before* the aggregate, which
    is exact: an image modified after ``since`` always outranks every image
    modified at or before it, so older images can neither become current for
    a changed record nor make an unchanged record look changed.  Applied
    there, it reaches the Parquet scan as a pushed filter.
    ``changed_until`` is an inclusive upper bound on the current image.
    ``count_images`` adds ``images``, the number of distinct rows per Id.
    ``keep`` narrows the image to the ranking columns plus those named, so
    the scan reads only what the caller uses (images that tie on every
    ranking column are then told apart by the kept columns alone).
    """
    rows = visible(df, spec, visible_until)
    if changed_since is not None:
        rows = rows.where(F.col(spec.modified_col) > F.lit(changed_since))
    if keep is not None:
        ranking = [spec.modified_col, spec.visible_col, "external_id__c", "Name"]
        rows = rows.select("Id", *ranking, *[c for c in keep if c not in ranking and c != "Id"])
    order = image_order(rows.columns, spec)
    aggs: list[Column] = [F.max(F.struct(*order)).alias(_IMAGE)]
    if count_images:
        # Distinct rows first (spread over all columns), then a plain count
        # per Id, so that an Id with very many images still folds map-side.
        rows = rows.dropDuplicates()
        aggs.append(F.count(F.lit(1)).alias("images"))
    out = rows.groupBy("Id").agg(*aggs)
    cols = [F.col("Id")] + [F.col(f"{_IMAGE}.{c}").alias(c) for c in rows.columns if c != "Id"]
    if count_images:
        cols.append(F.col("images"))
    out = out.select(*cols)
    if changed_until is not None:
        out = out.where(F.col(spec.modified_col) <= F.lit(changed_until))
    return out


def changed_records(
    df: DataFrame,
    spec: EntitySpec,
    since: dt.datetime | Column | None,
    *,
    until: dt.datetime | None = None,
    visible_until: dt.datetime | None = None,
) -> DataFrame:
    """Records whose current image (among rows visible at ``visible_until``)
    was modified in ``(since, until]``; ``until`` None means no upper bound."""
    return current_images(
        df, spec, visible_until=visible_until, changed_since=since, changed_until=until
    )
