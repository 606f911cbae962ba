"""Near-duplicate texts: an exact Jaccard join of word n-grams.

All n-grams have one global order, from rare to frequent. Texts with equal sets
become one class, so copies cost nothing further. Two classes can only be
similar when they share an n-gram near the beginning of their ordered sets;
these few n-grams propose the pairs. To verify them, the order is cut into
fragments: the overlap is counted fragment by fragment, wherever these parts of
a pair meet, and summed per pair.

A large group of near copies must not propose all its pairs. So the first round
only compares each text with the most central one that shares an n-gram with
it. The second round compares what is not yet known to be connected, which
makes the result exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bingewise.llm.components import connected_components
from bingewise.llm.storage import table_store
from bingewise.session import ensure_checkpoint_dir

BUCKETS = 1 << 18
FRAGMENTS = 8
MAX_CACHED = 500_000
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hash of each word, remembered while there is room."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_CACHED:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def ngram_set(text: str | None, size: int, hashes: WordHashes) -> np.ndarray:
    """Distinct hashes of all runs of ``size`` words, A-Z in lower case.

    A text with fewer words is one run; one without words has the empty set.
    """
    words = np.fromiter(map(hashes.__getitem__, (text or "").encode().lower().split()), dtype=np.uint64)
    if not len(words):
        return words
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for at in range(size):
        runs = (runs ^ words[at : at + len(runs)]) * MIX
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def _bucket(ngrams: np.ndarray) -> np.ndarray:
    return (ngrams % np.uint64(BUCKETS)).astype(np.int64)


def count_buckets(docs: DataFrame, size: int) -> np.ndarray:
    """How many texts hold n-grams of each hash bucket, counted over all texts.

    This orders the n-grams. Its size is fixed, and any order gives the same
    result, so that n-grams which share a bucket only cost some speed.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, total = WordHashes(), np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(total, _bucket(ngram_set(text, size, hashes)), 1)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    counts = docs.select("text").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found, total = counts.toPandas(), np.zeros(BUCKETS, dtype=np.int64)
    total[found["bucket"].to_numpy(dtype=int)] = found["n"].to_numpy(dtype=np.int64)
    return total


def _may_overlap(percent: int, a: str, b: str) -> Column:
    """Whether a pair can be similar if this n-gram is the first that it shares."""
    rest = F.least(F.col(f"{a}.n") - F.col(f"{a}.at"), F.col(f"{b}.n") - F.col(f"{b}.at"))
    return (100 + percent) * rest >= percent * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def _beginnings(docs: DataFrame, size: int, percent: int, counts: np.ndarray) -> DataFrame:
    """``(key, n, copy_of, ngrams)``: set size, hash of the set, and its first n-grams in order."""

    def begin(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ngrams = ngram_set(text, size, hashes)
                n = len(ngrams)
                ordered = ngrams[np.lexsort((ngrams, counts[_bucket(ngrams)]))]
                first = ordered[: n - -(-percent * n // 100) + 1] if n else ordered
                rows.append((n, xxhash.xxh3_128_digest(ngrams.tobytes()), first.view(np.int64)))
            yield pd.DataFrame(rows, columns=["n", "copy_of", "ngrams"]).assign(key=batch["key"].to_numpy())

    key_type = docs.schema["key"].dataType.simpleString()
    return docs.select("key", "text").mapInPandas(begin, f"n long, copy_of binary, ngrams array<long>, key {key_type}")


def _fragments(docs: DataFrame, size: int, counts: np.ndarray) -> DataFrame:
    """``(key, fragment, ngrams)``: the set of each text cut along the global order."""
    order = np.argsort(counts, kind="stable")
    share = np.cumsum(counts[order])
    fragment_of = np.zeros(BUCKETS, dtype=np.int64)
    fragment_of[order] = np.minimum(share * FRAGMENTS // max(1, share[-1]), FRAGMENTS - 1)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            rows = []
            for key, text in zip(batch["key"], batch["text"], strict=True):
                ngrams = ngram_set(text, size, hashes)
                parts = fragment_of[_bucket(ngrams)]
                rows += [(key, int(p), ngrams[parts == p].view(np.int64)) for p in np.unique(parts)]
            yield pd.DataFrame(rows, columns=["key", "fragment", "ngrams"])

    key_type = docs.schema["key"].dataType.simpleString()
    return docs.select("key", "text").mapInPandas(cut, f"key {key_type}, fragment int, ngrams array<long>")


def _with_keys(docs: DataFrame, keys: DataFrame, most_sent: int = 200_000) -> DataFrame:
    """The rows of ``docs`` with one of the keys; up to ``most_sent`` keys go to the texts, more meet them in a shuffle."""
    few = keys.limit(most_sent + 1).count() <= most_sent
    return docs.join(F.broadcast(keys) if few else keys, "key", "left_semi")


def _similar(pairs: DataFrame, sets: DataFrame, docs: DataFrame, cut: Callable, percent: int, store: Callable) -> DataFrame:
    """Those ``(a, b)`` pairs whose overlap, summed over fragments, is large enough.

    The beginnings of the sets are compared first. What two sets share is at most
    the shared part of their beginnings and what follows the beginning that ends
    first; this leaves few pairs to count in full.
    """
    enough = (100 + percent) * F.col("shared") >= percent * (F.col("n_a") + F.col("n_b"))
    left, right = (
        sets.select(F.col("key").alias(x), F.col("n").alias(f"n_{x}"), F.col("ngrams").alias(f"of_{x}")) for x in "ab"
    )
    rest = F.greatest(F.col("n_a") - F.size("of_a"), F.col("n_b") - F.size("of_b"))
    begun = pairs.join(left, "a").join(right, "b")
    begun = begun.withColumn("shared", F.size(F.array_intersect("of_a", "of_b")) + rest)
    pairs = store(begun.where(enough).select("a", "b", "n_a", "n_b"))

    fragments = store(cut(_with_keys(docs, pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct())))
    left, right = (
        fragments.select(F.col("key").alias(x), "fragment", F.col("ngrams").alias(f"of_{x}")) for x in "ab"
    )
    partial = pairs.join(left, "a").join(right, ["b", "fragment"]).select(
        "a", "b", "n_a", "n_b", F.size(F.array_intersect("of_a", "of_b")).alias("shared")
    )
    overlap = partial.groupBy("a", "b", "n_a", "n_b").agg(F.sum("shared").alias("shared"))
    return overlap.where(enough).select("a", "b")


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``(key, n, component)`` for each row of ``docs``, which has columns ``key`` and ``text``.

    Two texts are linked when their sets of ``size``-word runs have a Jaccard
    similarity of at least ``percent`` hundredths. ``n`` is the size of the set
    and ``component`` the smallest key that links lead to. A null text or one
    without words has the empty set and is linked with nothing. Keys are unique
    and not null.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select("key", "text")
    counts = count_buckets(docs, size)
    store = table_store(docs.sparkSession, "similar_groups")
    sets = store(_beginnings(docs, size, percent, counts))
    classes = store(sets.where("n > 0").groupBy("copy_of").agg(F.min("key").alias("key")))
    # Only n-grams that two classes share can propose a pair; one shuffle finds and keeps them.
    postings = sets.join(classes.select("key"), "key", "left_semi").select(
        "key", F.col("n").cast("int").alias("n"), F.posexplode("ngrams").alias("at", "ngram")
    )
    holders = F.count("*").over(Window.partitionBy("ngram"))
    postings = store(postings.withColumn("holders", holders).where("holders > 1").drop("holders"))

    # The text with the fewest rarer n-grams before a shared one is the most central.
    rank = F.shiftleft(F.col("at").cast("long"), 40) + F.pmod(F.xxhash64("key"), F.lit(1 << 40))
    centre = postings.groupBy("ngram").agg(*(F.min_by(c, rank).alias(c) for c in ("key", "n", "at")))
    met = postings.alias("x").join(centre.alias("c"), "ngram").where("x.key <> c.key")
    pairs = met.where(_may_overlap(percent, "x", "c")).select(F.col("c.key").alias("a"), F.col("x.key").alias("b"))

    def cut(texts: DataFrame) -> DataFrame:
        return _fragments(texts, size, counts)

    links = store(_similar(pairs.distinct(), sets, docs, cut, percent, store))

    known = connected_components(links).withColumnRenamed("node", "key")
    labelled = postings.join(known, "key", "left").withColumn("component", F.coalesce("component", "key"))
    home = centre.select("ngram", "key").join(known, "key", "left").select(
        "ngram", F.coalesce("component", "key").alias("home")
    )
    labelled = store(labelled.join(home, "ngram"))
    apart = labelled.where("component <> home")
    met = apart.alias("x").join(labelled.alias("y"), "ngram").where("x.component <> y.component")
    met = met.where("y.component = y.home or x.key < y.key").where(_may_overlap(percent, "x", "y"))
    pairs = met.select(F.least("x.key", "y.key").alias("a"), F.greatest("x.key", "y.key").alias("b")).distinct()
    links = links.union(_similar(pairs, sets, docs, cut, percent, store))

    component = connected_components(links).withColumnRenamed("node", "first")
    classes = classes.select("copy_of", F.col("key").alias("first")).join(component, "first", "left")
    members = sets.join(classes, "copy_of", "left")
    return members.select("key", "n", F.coalesce("component", "first", "key").alias("component"))
