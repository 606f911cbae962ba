"""Exact ranks and dense indexes without funnelling a group through one task.

A plain ``row_number()`` over a whole class or a whole table sorts all of it
in a single task. Both operators here split the order into many ordered
pieces, count each piece (a small table), turn the counts into offsets and
number rows inside each piece in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HASH_BUCKET_BITS = 12  # 4096 ordered pieces per group
SIGN_BIT = -(2**63)


def seeded_order_key(key: str | F.Column, seed: int) -> F.Column:
    """A pseudo-random but repeatable order: the 64-bit hash of the key and seed."""
    return F.xxhash64(F.col(key) if isinstance(key, str) else key, F.lit(seed))


def hashed_rank(df: DataFrame, groups: list[str], key: str, seed: int, rank_col: str = "rank") -> DataFrame:
    """Exact 0-based rank of each row within its group, in seeded random order.

    Order is by (hash of key and seed, key). The hash's top bits cut each
    group into up to 4096 ordered buckets, so no bucket gathers more than a
    sliver of a group; bucket counts (groups x 4096 rows at most, hence safe
    to broadcast) give the offsets.
    """
    h = seeded_order_key(key, seed)
    unsigned_top = F.shiftrightunsigned(h.bitwiseXOR(F.lit(SIGN_BIT)), 64 - HASH_BUCKET_BITS)
    keyed = df.withColumn("_h", h).withColumn("_bucket", unsigned_top.cast("int"))
    counts = keyed.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy(*groups, "_bucket").orderBy("_h", key)
    ranked = keyed.join(F.broadcast(offsets), [*groups, "_bucket"]).withColumn(
        rank_col, (F.col("_offset") + F.row_number().over(local) - 1).cast("long")
    )
    return ranked.drop("_h", "_bucket", "_offset")


def dense_index(df: DataFrame, order: list[str], index_col: str = "row_index", partitions: int | None = None) -> DataFrame:
    """Number rows 0..n-1 without gaps in ascending ``order``.

    Rows are range-partitioned and sorted on ``order`` and checkpointed to
    the shared folder, so partition contents and their order are fixed. Each
    partition's row count becomes an offset (one small row per partition)
    and every row adds its place inside its partition.
    """
    spark = df.sparkSession
    n_parts = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    laid_out = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = laid_out.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    )
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    out = tagged.join(F.broadcast(offsets), "_pid").withColumn(index_col, (F.col("_offset") + F.col("_local")).cast("long"))
    return out.drop("_pid", "_local", "_offset")


def top_k_per_group(
    df: DataFrame, groups: list[str], order: list[F.Column], k: int, tie_key: str, buckets: int = 64
) -> DataFrame:
    """The first ``k`` rows of each group in ``order`` (exact), with a 1-based ``rank``.

    A group is first split into ``buckets`` salted pieces by the hash of
    ``tie_key``; each piece keeps its own first k, and only those k x buckets
    candidates per group are ranked together. The global first k are always
    among the pieces' first k, so the result is exact while no single task
    ever sorts a whole hot group.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(tie_key)), F.lit(buckets)))
    piece = Window.partitionBy(*groups, "_salt").orderBy(*order, F.col(tie_key).asc())
    candidates = salted.withColumn("_r", F.row_number().over(piece)).where(F.col("_r") <= k).drop("_r", "_salt")
    whole = Window.partitionBy(*groups).orderBy(*order, F.col(tie_key).asc())
    return candidates.withColumn("rank", F.row_number().over(whole).cast("int")).where(F.col("rank") <= k)


def place_by_value(df: DataFrame, column: str, place_col: str, step: float = 0.01) -> DataFrame:
    """Adds 1 + the number of rows with a higher ``column``; equal values share a place.

    Rows are counted per distinct value. Values are sorted within ranges of
    width ``step``, and the totals of higher ranges are added, so no task sorts
    all values. Meant for values on a bounded scale, such as ratings.
    """
    counts = df.groupBy(column).agg(F.count("*").alias("_n")).withColumn("_range", F.floor(F.col(column) / step))
    ranges = counts.groupBy("_range").agg(F.sum("_n").alias("_total"))

    def higher(window, n: str) -> F.Column:
        return F.coalesce(F.sum(n).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    ranges = ranges.select("_range", higher(Window.orderBy(F.desc("_range")), "_total").alias("_above"))
    within = Window.partitionBy("_range").orderBy(F.desc(column))
    places = counts.join(ranges, "_range").select(
        column, (F.lit(1) + F.col("_above") + higher(within, "_n")).cast("long").alias(place_col)
    )
    return df.join(places, column)
