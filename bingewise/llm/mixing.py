"""Mixing sources to target weights by Sainte-Laguë apportionment of word blocks.

Each source gets a target: its share of the mix by weight, at most a fixed
multiple of its own size, with what it can't use shared out again. The mix is a
whole number of equal blocks. They go to the sources one by one, always to the
one with the highest quotient of target and 2 * blocks + 1, and in the same way
from each source to its shards, so that every shard knows its integer quota.

Within a shard the documents stand in a seeded order and are cut into blocks.
The blocks taken are whole rounds over the shard and one seeded run of
neighbours, which leaves nearly all documents in one piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bingewise.llm.storage import table_store


def source_targets(totals: DataFrame, share: float, most_copies: int) -> DataFrame:
    """``(source, weight, source_size)`` with the ``target`` of each source.

    Targets are in proportion to the weights and add up to ``share`` times all
    sizes, but none exceeds ``most_copies`` times its source. A source without a
    weight, or with one of 0, has the target 0.
    """
    weight = F.when(F.col("weight") > 0, F.col("weight").cast("double"))
    room = most_copies * F.col("source_size").cast("double")
    by_room = Window.orderBy(F.try_divide(room, weight).asc_nulls_last(), "source")
    before, every = by_room.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    # What one unit of weight gets if just the sources before this one are used up:
    # too little as long as this one is used up too, and too little again later on.
    left = share * F.sum("source_size").over(every) - F.coalesce(F.sum(room * weight / weight).over(before), F.lit(0.0))
    weights_left = F.sum(weight).over(every) - F.coalesce(F.sum(weight).over(before), F.lit(0.0))
    leveled = totals.withColumn("level", F.when(weight.isNotNull(), F.try_divide(left, weights_left)))
    target = F.when(weight.isNotNull(), F.least(room, weight * F.max("level").over(every)))
    return leveled.withColumn("target", F.coalesce(target, F.lit(0.0))).drop("level")


def apportion(units: DataFrame, group: str, unit: str, votes: str, seats: str) -> DataFrame:
    """``units`` with their ``quota`` of the ``seats`` of their group.

    Seats go one by one to the unit with the highest votes / (2 * quota + 1), and
    to the smallest unit among equals. Any such result lies within half a seat of
    strict proportion to some total between seats - units / 2 and
    seats + units / 2, so that only seats between these bounds are compared.
    """
    whole = Window.partitionBy(group)
    part = F.try_divide(F.col(votes).cast("double"), F.sum(votes).over(whole))
    spread = F.count("*").over(whole) / 2
    sure = F.greatest(F.lit(0), F.floor(part * (F.col(seats) - spread) - 0.5))
    possible = F.greatest(sure + 1, F.ceil(part * (F.col(seats) + spread) + 0.5))
    bounds = units.withColumn("sure", F.coalesce(sure, F.lit(0))).withColumn("possible", F.coalesce(possible, F.lit(1)))
    bounds = bounds.withColumn("open", F.col(seats) - F.sum("sure").over(whole))
    contested = bounds.withColumn("seat", F.explode(F.sequence(F.col("sure") + 1, F.col("possible"))))
    quotient = F.col(votes) / (2 * F.col("seat") - 1)
    place = F.row_number().over(whole.orderBy(quotient.desc(), unit, "seat"))
    won = contested.withColumn("won", ((place <= F.col("open")) & (F.col(votes) > 0)).cast("long"))
    return won.groupBy(*units.columns, "sure").agg(F.sum("won").alias("won")).select(
        *units.columns, (F.col("sure") + F.col("won")).alias("quota")
    )


def _part(start: Column, end: Column) -> Column:
    """The words of a document that lie between two places of its shard."""
    start, end = F.greatest(F.col("start"), start), F.least(F.col("start") + F.col("size"), end)
    return F.struct((start - F.col("start")).alias("start"), (end - F.col("start")).alias("end"))


def mix_sources(
    sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.5,
    most_copies: int = 2,
    block_words: int = 16,
    shard_words: int = 1 << 20,
    seed: int = 42,
) -> DataFrame:
    """What a mix by weights takes of each document: ``(key, source, size, source_size, target, copies, parts, taken)``.

    ``sizes`` has columns ``key``, ``source`` and ``size`` (words, 0 or more),
    and ``weights`` has ``source`` and ``weight``; null is a source like others.
    Other columns are ignored. A document is taken ``copies`` times as a whole
    and once more in each of its ``parts``, ranges of words; ``taken`` counts all
    these words. Equal inputs give equal results; rows with the same key, source
    and size may swap theirs. An empty table gives an empty mix.
    """
    stored = table_store(sizes.sparkSession, "source_mix")
    sizes = stored(sizes.select("key", "source", "size", F.xxhash64(F.lit(seed), "key", "size").alias("order")))
    weights = weights.select(F.col("source").alias("weighted"), "weight")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    totals = totals.join(weights, F.col("source").eqNullSafe(F.col("weighted")), "left").drop("weighted")
    mix = source_targets(totals, share, most_copies).withColumn("mix", F.lit(0)).withColumn(
        "place", F.row_number().over(Window.orderBy("source"))
    )
    mix = mix.withColumn("blocks", F.round(F.sum("target").over(Window.partitionBy("mix")) / block_words).cast("long"))
    quotas = stored(apportion(mix, "mix", "place", "target", "blocks").select(
        F.col("source").alias("of"), "place", "source_size", "target", "quota",
        F.ceil(F.greatest(F.col("source_size"), F.lit(1)) / shard_words).alias("shards"),
    ))

    rows = sizes.join(quotas, F.col("source").eqNullSafe(F.col("of"))).withColumn("shard", F.pmod("order", "shards"))
    shards = rows.groupBy("place", "shard", "quota").agg(F.sum("size").alias("words"))
    shards = apportion(shards.withColumnRenamed("quota", "blocks"), "place", "shard", "words", "blocks")
    cut = F.greatest(F.lit(1), F.round(F.col("words") / block_words)).cast("long")
    taken = F.least(F.col("quota"), most_copies * F.col("cut"))
    shards = stored(shards.withColumn("cut", cut).select(
        "place", "shard", "words", "cut", taken.alias("blocks"),
        F.pmod(F.xxhash64(F.lit(seed), "place", "shard"), F.col("cut")).alias("first"),
    ))

    before = Window.partitionBy("place", "shard").orderBy("order", "key", "size").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.drop("quota").withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)))
    rows = rows.join(shards, ["place", "shard"])
    # The run of extra blocks starts at a seeded block and goes on at the beginning of the shard.
    last = F.col("first") + F.expr("blocks % cut")

    def at(block: Column) -> Column:
        return F.floor(block * F.col("words") / F.col("cut")).cast("long")

    parts = F.array(
        _part(F.lit(0), at(F.greatest(last - F.col("cut"), F.lit(0)))),
        _part(at(F.col("first")), at(F.least(last, F.col("cut")))),
    )
    rows = rows.withColumn("copies", F.expr("blocks div cut")).withColumn(
        "parts", F.filter(parts, lambda part: part["start"] < part["end"])
    )
    extra = F.aggregate("parts", F.lit(0).cast("long"), lambda total, part: total + part["end"] - part["start"])
    return rows.select(
        "key", "source", "size", "source_size", "target", "copies", "parts",
        (F.col("copies") * F.col("size") + extra).alias("taken"),
    )
