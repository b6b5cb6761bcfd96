"""Relations between CRM objects and application tables.

The domain → account reference is heavily skewed (one account can own a
large share of all domains).  Where only the existence of a reference
matters, the referencing side is first reduced to its distinct values,
which folds the hot key map-side before any shuffle.  Where every domain
row is kept (``attach_parent``), the account side holds one row per Id and
the hot owners are split off and joined against a broadcast of their own
account rows (``skew_aware_join``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncweave.functions.keys import integer_key, key_problem
from syncweave.operators.joins import broadcast_if_small, hot_keys, skew_aware_join


def attach_parent(domains: DataFrame, accounts: DataFrame, hot: list | None = None) -> DataFrame:
    """Each domain with its owner's Id and Name, looked up among all accounts.

    ``accounts`` holds one row per account Id (its current image), so the
    join never multiplies a domain.  A null or unknown reference keeps the
    domain, with nulls.  Ids match exactly.  ``hot`` names owners to split
    off (found from the domains when not given).
    """
    owners = accounts.select(F.col("Id").alias("organisation__r_id"), F.col("Name").alias("organisation__r_name"))
    return skew_aware_join(domains, owners, "Organisation__c", "organisation__r_id", "left", hot).select(
        F.col("Id").alias("salesforce_id"),
        F.col("Organisation__c").alias("organisation__c"),
        "organisation__r_id",
        "organisation__r_name",
    )


def hot_owners(raw_domains: DataFrame) -> list:
    """Owners holding a large share of the domain rows, found on the raw
    export's reference column alone (a pruned scan)."""
    return hot_keys(raw_domains.select("Organisation__c"), "Organisation__c")


def referenced_ids(domains: DataFrame, ref_col: str = "Organisation__c") -> DataFrame:
    """Distinct non-null values of a reference column."""
    return domains.select(F.col(ref_col).alias("_ref")).where(F.col("_ref").isNotNull()).distinct()


def find_orphans(accounts: DataFrame, domains: DataFrame) -> DataFrame:
    """Accounts that no domain references.  An anti-join, so a null reference
    excludes nothing (unlike ``NOT IN``)."""
    return accounts.join(referenced_ids(domains), F.col("Id") == F.col("_ref"), "left_anti")


def domains_without_owner(domains: DataFrame, account_ids: DataFrame, hot: list | None = None) -> DataFrame:
    """Domains whose organisation reference is null ('none') or names no
    account row ('unknown')."""
    known = account_ids.select(F.col("Id").alias("_known_id"))
    joined = skew_aware_join(domains, known, "Organisation__c", "_known_id", "left", hot)
    reason = F.when(F.col("Organisation__c").isNull(), F.lit("none")).when(
        F.col("_known_id").isNull(), F.lit("unknown")
    )
    return joined.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("_known_id")


def find_dangling_keys(changes: DataFrame, target: DataFrame, key_col: str = "id") -> DataFrame:
    """Change rows whose integer key names no target row (rows without a
    valid key are not dangling).  Adds ``key_value``."""
    keyed = changes.withColumn("key_value", integer_key(key_col)).where(F.col("key_value").isNotNull())
    ids = target.select(F.col("id").alias("_target_id"))
    return keyed.join(ids, F.col("key_value") == F.col("_target_id"), "left_anti")


def unkeyed_records(current: DataFrame) -> DataFrame:
    """Records whose external id is missing or not an integer key, with the reason."""
    return current.withColumn("reason", key_problem("external_id__c")).where(F.col("reason").isNotNull())


def external_id_conflicts(current: DataFrame, model: str) -> DataFrame:
    """Records sharing an integer key with another record of the same model.

    ``winner`` marks the record the latest-wins rule keeps: greatest
    LastModifiedDate, then greatest Id.  Groups are aggregated, then joined
    back, so a very large group is never held in one task.
    """
    keyed = current.select(
        F.lit(model).alias("model"),
        integer_key("external_id__c").alias("key_value"),
        F.col("Id").alias("salesforce_id"),
        "external_id__c",
        F.col("LastModifiedDate").alias("lastmodifieddate"),
    ).where(F.col("key_value").isNotNull())
    groups = keyed.groupBy("model", "key_value").agg(
        F.count(F.lit(1)).alias("_n"), F.max(F.struct("lastmodifieddate", "salesforce_id")).alias("_best")
    ).where(F.col("_n") > 1)
    return keyed.join(groups, ["model", "key_value"], "inner").select(
        "model",
        "key_value",
        "salesforce_id",
        "external_id__c",
        "lastmodifieddate",
        (F.col("salesforce_id") == F.col("_best.salesforce_id")).alias("winner"),
    )


def xref_key_duplicates(xref: DataFrame) -> DataFrame:
    """Xref rows whose (object_id, content_type_id) is held by two or more rows."""
    copies = xref.groupBy("object_id", "content_type_id").agg(F.count(F.lit(1)).alias("copies")).where(
        F.col("copies") > 1
    )
    return xref.join(copies, ["object_id", "content_type_id"], "inner").select(
        "id", "object_id", "content_type_id", "salesforce_id", "batch", "copies"
    )


def xref_dangling_objects(xref: DataFrame, content_types: DataFrame, target_ids: dict[str, DataFrame]) -> DataFrame:
    """Xref rows of checked content types whose object_id is the decimal text
    of no id of that model's table.

    ``target_ids`` maps a model name to a frame with its table's ``id``
    column; xref rows of other content types are not checked.
    """
    checked = broadcast_if_small(
        content_types.where(F.col("model").isin(*target_ids)).select(
            F.col("id").alias("content_type_id"), "model"
        )
    )
    rows = xref.join(checked, "content_type_id", "inner")
    present = reduce(
        DataFrame.unionByName,
        [
            ids.select(F.lit(model).alias("_t_model"), F.col("id").cast("string").alias("_t_obj"))
            for model, ids in target_ids.items()
        ],
    )
    cond = (F.col("model") == F.col("_t_model")) & (F.col("object_id") == F.col("_t_obj"))
    return rows.join(present, cond, "left_anti").select(
        "id", "object_id", "content_type_id", "model", "salesforce_id"
    )


def id_aliases(ids: DataFrame) -> DataFrame:
    """Every text that names a CRM Id: the Id itself, its 15-character form
    and its lower-cased form.  One row per alias with the Id it names and how;
    an exact match beats a short one, which beats a lower-cased one, and among
    Ids named at the same rank the greatest wins.  Columns: alias, kind,
    resolved_id."""
    forms = [
        ids.select(F.col("Id").alias("alias"), F.lit(0).alias("_rank"), F.lit("exact").alias("kind"), "Id"),
        ids.select(F.substring("Id", 1, 15).alias("alias"), F.lit(1).alias("_rank"), F.lit("short").alias("kind"), "Id"),
        ids.select(F.lower("Id").alias("alias"), F.lit(2).alias("_rank"), F.lit("lower").alias("kind"), "Id"),
    ]
    rows = reduce(DataFrame.unionByName, forms)
    best = F.max(F.struct((-F.col("_rank")).alias("_r"), "Id", "kind")).alias("_b")
    return rows.groupBy("alias").agg(best).select(
        "alias", F.col("_b.kind").alias("kind"), F.col("_b.Id").alias("resolved_id")
    )


def salesforce_id_health(target: DataFrame, aliases: DataFrame, winners: DataFrame) -> DataFrame:
    """Each target row's stored salesforce_id classified against the CRM.

    ``aliases`` comes from ``id_aliases``; ``winners`` holds (key_value,
    salesforce_id) - the latest CRM record per integer key.  status is
    'missing' (null or blank), 'exact', 'short' (15-character form),
    'lower' (lower-cased) or 'unknown'; ``expected_id`` is the record whose
    key equals the row's id, ``agrees`` whether the stored value names it.
    """
    named = target.join(aliases, F.col("salesforce_id") == F.col("alias"), "left")
    expected = winners.select(F.col("key_value"), F.col("salesforce_id").alias("expected_id"))
    joined = named.join(expected, F.col("id") == F.col("key_value"), "left")
    blank = F.col("salesforce_id").isNull() | (F.trim("salesforce_id") == "")
    status = F.when(blank, F.lit("missing")).otherwise(F.coalesce(F.col("kind"), F.lit("unknown")))
    return joined.select(
        "id",
        "salesforce_id",
        status.alias("status"),
        F.when(~blank, F.col("resolved_id")).alias("resolved_id"),
        "expected_id",
        F.coalesce(F.when(~blank, F.col("resolved_id")) == F.col("expected_id"), F.lit(False)).alias("agrees"),
    )
