"""Pieces the text operators share: word rules, table reads and saved steps."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncweave.session import new_workspace
from syncweave.sources.tables import table_path

# A word is a run of characters other than the six ASCII blanks.
WORD = r"[^\x20\x09-\x0D]+"


def read_parquet(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the shared work folder and read it back.

    Later stages then start from files that any executor can read, so a lost
    executor costs only its running tasks, and the planner knows the size.
    """
    path = new_workspace(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(text: str | Column = "text") -> Column:
    """The text of a row, a null counting as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone.

    ``lower`` does the same for a text of ASCII only and is much faster.
    """
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def remainder(key: str | Column, divisor: int) -> Column:
    """crc32 of the key as text, modulo ``divisor``: a fixed split into folds.

    A null key falls into fold 0.
    """
    column = F.col(key) if isinstance(key, str) else key
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % divisor, F.lit(0))
