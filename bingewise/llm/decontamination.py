"""Benchmark decontamination: passages of test items inside training documents.

An item becomes windows of ten consecutive words, and a document is hit where
all words of a window stand in order. This is a set join with full containment,
so one word of each window suffices as its prefix: the one that the fewest
documents hold. Where a document has that word, its position in the window
bounds the place of the whole window, which is then compared word by word.

Items are cut into blocks of bounded size; each block is one pass over the
documents and adds to what the earlier ones found.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from bingewise.llm.mapping import map_texts
from bingewise.session import ensure_checkpoint_dir

WINDOW = 10
# Bytes of UTF-8: A-Z become a-z; all ASCII but letters and digits separates words.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))

Words = list[bytes]


def split_words(text: str | None) -> Words:
    return (text or "").encode().translate(FOLD).split()


def windows_of(words: Words, size: int = WINDOW) -> set[tuple[bytes, ...]]:
    """All windows of an item; a shorter item is one window, one without words none."""
    if not words:
        return set()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))}


def document_frequencies(docs: DataFrame, wanted: frozenset[bytes]) -> Counter:
    """How many documents hold each of the wanted words."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(wanted.intersection(split_words(text)))
        yield pd.DataFrame({"word": list(found), "n": list(found.values())})

    counts = docs.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return Counter({bytes(row["word"]): row["n"] for row in counts.collect()})


class WindowIndex:
    """Windows by their rarest word, with its place in the window and the items."""

    def __init__(self, items: Iterable[tuple[object, Words]], frequency: Counter):
        owners: dict[tuple[bytes, ...], list] = defaultdict(list)
        for item, words in items:
            for window in windows_of(words):
                owners[window].append(item)
        self.by_prefix: dict[bytes, list[tuple[int, Words, list]]] = defaultdict(list)
        for window, holders in owners.items():
            place = min(range(len(window)), key=lambda i: (frequency[window[i]], window[i]))
            self.by_prefix[window[place]].append((place, list(window), holders))

    def search(self, words: Words) -> tuple[list[tuple[int, int]], set]:
        """Word ranges where windows occur, and the items that these belong to."""
        ranges, found = set(), set()
        for at in [i for i, word in enumerate(words) if word in self.by_prefix]:
            for place, window, holders in self.by_prefix[words[at]]:
                start = at - place
                if start >= 0 and words[start : start + len(window)] == window:
                    ranges.add((start, start + len(window)))
                    found.update(holders)
        return sorted(ranges), found


def covered_words(ranges: Column) -> Column:
    """Number of words inside sorted ranges that may overlap."""

    def add(state: Column, r: Column) -> Column:
        new = F.greatest(r["end"] - F.greatest(r["start"], state["end"]), F.lit(0))
        return F.struct(F.greatest(r["end"], state["end"]).alias("end"), (state["n"] + new).alias("n"))

    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(ranges, start, add, lambda state: state["n"])


def _blocks(items: Iterable[Row], max_words: int) -> Iterator[list[tuple[object, Words]]]:
    """Items in blocks of at most ``max_words`` words, or of one item; at least one block."""
    block, size = [], 0
    for row in items:
        words = split_words(row["text"])
        if block and size + len(words) > max_words:
            yield block
            block, size = [], 0
        block.append((row["item"], words))
        size += len(words)
    yield block


def find_passages(docs: DataFrame, items: DataFrame, max_words: int = 200_000) -> DataFrame:
    """``docs`` with columns ``n_words``, ``ranges`` and ``items``.

    ``docs`` has a column ``text`` and any others but these three; ``items`` has
    ``item`` (an integer) and ``text``. ``ranges`` are the word ranges, end
    exclusive, where windows of items occur, sorted; ``items`` are their distinct
    items. Texts with a null ``item`` add ranges but no item. Null texts have no
    words. ``max_words`` bounds the block of items that a task holds.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    names = [*docs.columns, "n_words", "ranges", "items"]
    pair = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    result = pa.struct([("n_words", pa.int64()), ("ranges", pa.list_(pair)), ("items", pa.list_(pa.int64()))])
    result_type = "struct<n_words:bigint,ranges:array<struct<start:int,end:int>>,items:array<bigint>>"
    found = docs.withColumn("__found", F.lit(None).cast(result_type))
    # Without items there is one empty block, as the words are counted all the same.
    blocks = _blocks(items.select("item", "text").toLocalIterator(), max_words)
    for number, block in enumerate(blocks):
        frequency = document_frequencies(docs, frozenset(word for _, words in block for word in words))
        index = WindowIndex(block, frequency)

        def start(index: WindowIndex = index) -> Callable:
            def search(texts: list[str | None]) -> list[tuple]:
                rows = []
                for text in texts:
                    words = split_words(text)
                    ranges, held = index.search(words)
                    rows.append((len(words), ranges, list(held - {None})))
                return rows

            return search

        earlier = found.checkpoint() if number else found
        new = map_texts(earlier.withColumn("__text", F.col("text")), "__new", result_type, result, start)
        none = F.array()
        found = new.withColumnRenamed("__text", "text").withColumn("__found", F.struct(
            F.col("__new.n_words").alias("n_words"),
            F.array_union(F.coalesce("__found.ranges", none), "__new.ranges").alias("ranges"),
            F.array_union(F.coalesce("__found.items", none), "__new.items").alias("items"),
        ))
    return found.select(
        *docs.columns, "__found.n_words", F.sort_array("__found.ranges").alias("ranges"), "__found.items"
    ).toDF(*names)
