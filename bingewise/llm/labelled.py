"""Bounded samples of labelled texts for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether the row with this key belongs to one of ``folds`` repeatable parts."""
    return F.crc32(key.cast("string").cast("binary")) % folds == fold


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """``(key, text, label)`` of about ``max_rows`` labelled texts, all if there are fewer.

    Both inputs have a column ``key``. The picked labels are few by
    construction, so they are sent to the texts instead of moving the texts.
    """
    usable = labels.where("key is not null and label is not null").select("key", F.col("label").cast("int").alias("label"))
    parts = max(1, -(-usable.count() // max_rows))
    picked = usable.where(F.pmod(F.xxhash64("key"), F.lit(parts)) == 0)
    return docs.select("key", "text").join(F.broadcast(picked), "key")
