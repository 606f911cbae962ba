"""Ranked lexical search: an inverted index in shards, searched by Block-Max MaxScore.

Every task indexes its own documents, without a shuffle. A row of the index is a
block of compressed postings of one term, with the highest count of the term and
the length of the shortest document in it. These bound what the block can add to
a score, and the highest bound of its blocks is that of the whole list.

A query takes its lists from the highest bound to the lowest. As soon as all
lists left could not lift a new document into the best, they are no longer
essential: they only add to documents already found. The bounds of their blocks
turn down most of these before a block is decompressed. The best documents of
each shard are merged at the end.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bingewise.llm.storage import table_store

BLOCK = 128
SHARD_BYTES = 2_500_000  # arrays beyond 4 MB can cost more time for memory than the sort itself
QUERIES_AT_ONCE = 64
# Terms are runs of letters, digits and characters beyond ASCII; A-Z become a-z and the rest a space.
TERM_BYTES = bytes(c if c >= 128 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ALL_DOCS = ""  # the list of all documents, with their lengths for counts


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whole numbers from 0 as bytes, seven bits in each, and where each number ends."""
    size = np.ones(len(values), dtype=np.int64)
    for bits in range(7, 63, 7):
        size += values >> bits > 0
    ends = np.cumsum(size)
    packed = np.zeros(ends[-1] if len(ends) else 0, dtype=np.uint8)
    for at in range(size.max(initial=0)):
        has = size > at
        more = (size[has] > at + 1) * 128
        packed[(ends - size)[has] + at] = (values[has] >> 7 * at & 127) + more
    return packed, ends


def unpack(packed: bytes) -> np.ndarray:
    data = np.frombuffer(packed, dtype=np.uint8)
    ends = np.flatnonzero(data < 128)
    starts = np.append(0, ends[:-1] + 1)
    values, size = np.zeros(len(ends), dtype=np.int64), ends - starts + 1
    for at in range(size.max(initial=0)):
        has = size > at
        values[has] += (data[starts[has] + at].astype(np.int64) & 127) << 7 * at
    return values


def _index_shard(number: int, keys: pa.Array, texts: list[bytes | None]) -> pa.RecordBatch:
    ids = defaultdict(count(1).__next__)
    codes, lengths = [], np.zeros(len(texts), dtype=np.int64)
    for at, text in enumerate(texts):
        terms = text.translate(TERM_BYTES).split() if text else []
        codes.append(np.fromiter(map(ids.__getitem__, terms), dtype=np.int64, count=len(terms)))
        lengths[at] = len(terms)
    docs = np.repeat(np.arange(len(texts)), lengths)
    found, times = np.unique(np.concatenate(codes) << 32 | docs, return_counts=True)
    filled = np.flatnonzero(lengths)  # the list of all documents comes first, as term 0
    term = np.append(np.zeros(len(filled), dtype=np.int64), found >> 32)
    doc, times = np.append(filled, found & 0xFFFFFFFF), np.append(lengths[filled], times)

    begins = np.flatnonzero(np.append(True, term[1:] != term[:-1])[: len(term)])
    place = np.arange(len(term)) - np.repeat(begins, np.diff(np.append(begins, len(term))))
    blocks = np.flatnonzero(place % BLOCK == 0)
    steps = np.diff(doc, prepend=0)
    steps[blocks] = doc[blocks]
    packed, ends = pack(np.column_stack([steps, times]).ravel())
    offsets = np.append(0, ends[np.append(blocks[1:], len(term)) * 2 - 1]) if len(term) else np.zeros(1)
    postings = pa.Array.from_buffers(
        pa.binary(), len(blocks), [None, pa.py_buffer(offsets.astype(np.int32).tobytes()), pa.py_buffer(packed.tobytes())]
    )
    names = pa.array([ALL_DOCS.encode(), *ids], pa.binary()).cast(pa.string())
    of_all = np.append(blocks, len(term))[: np.searchsorted(term[blocks], 1) + 1]
    key_ends = np.append(of_all, np.full(len(blocks) + 1 - len(of_all), of_all[-1])).astype(np.int32)

    def reduced(how: np.ufunc, values: np.ndarray) -> pa.Array:
        return pa.array(how.reduceat(values, blocks) if len(blocks) else values, pa.int64())

    columns = {
        "shard": pa.array(np.full(len(blocks), number)),
        "term": names.take(pa.array(term[blocks])),
        "last": pa.array(doc[np.append(blocks[1:], len(term)) - 1] if len(blocks) else doc, pa.int64()),
        "n": pa.array(np.diff(np.append(blocks, len(term)))),
        "total": reduced(np.add, times),
        "most": reduced(np.maximum, times),
        "shortest": reduced(np.minimum, lengths[doc]),
        "postings": postings,
        "keys": pa.ListArray.from_arrays(pa.array(key_ends), keys.take(pa.array(filled))),
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def build_index(docs: DataFrame, shard_docs: int = 1 << 16) -> DataFrame:
    """The index of all whole texts of ``docs``, which has columns ``key`` and ``text``.

    Each row is a block of up to 128 documents with a term. A shard holds about
    ``shard_docs`` documents, fewer if they are long, numbered in the order of
    their keys, a missing key last. Null texts and texts without a term are left
    out.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size, rows = TaskContext.get().partitionId() << 32, [], 0, 0

        def shard() -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            table = table.take(pc.sort_indices(table, [("key", "ascending")], null_placement="at_end")).combine_chunks()
            keys = table["key"].combine_chunks()
            keys = keys.chunk(0) if isinstance(keys, pa.ChunkedArray) else keys
            return _index_shard(number, keys, table["text"].cast(pa.binary()).to_pylist())

        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                held.append(batch.slice(at, BLOCK))
                size += held[-1].column(1).nbytes
                rows += held[-1].num_rows
                if size >= SHARD_BYTES or rows >= shard_docs:
                    yield shard()
                    number, held, size, rows = number + 1, [], 0, 0
        if held:
            yield shard()

    numbers = "last long, n long, total long, most long, shortest long"
    key_type = docs.schema["key"].dataType.simpleString()
    schema = f"shard long, term string, {numbers}, postings binary, keys array<{key_type}>"
    return docs.select("key", "text").mapInArrow(index, schema)


def _impact(weight: np.ndarray | int, times: np.ndarray, norm: np.ndarray) -> np.ndarray:
    return weight * (1_000_000_000 * times // (1000 * times + 8 * norm))


class PostingList:
    """The blocks of a term in one shard, in the order of their documents."""

    def __init__(self, last: np.ndarray, n: np.ndarray, bounds: np.ndarray, packed: list[bytes], weight: int, norm: np.ndarray):
        self.last, self.n, self.bounds, self.packed = last, n, bounds, packed
        self.weight, self.norm = weight, norm
        self.bound = int(bounds.max())
        self.whole: tuple[np.ndarray, np.ndarray] | None = None

    def postings(self, blocks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Documents of some blocks, or of all, and how often each holds the term."""
        chosen = self.packed if blocks is None else [self.packed[at] for at in blocks.tolist()]
        steps, times = unpack(b"".join(chosen)).reshape(-1, 2).T
        n = self.n if blocks is None else self.n[blocks]
        summed = np.cumsum(steps)
        begins = np.cumsum(n) - n
        return summed - np.repeat(summed[begins] - steps[begins], n), times

    def read(self, blocks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Documents of some blocks, or of all, and what the term adds to each of them."""
        if self.whole is not None:
            return self.whole
        docs, times = self.postings(blocks)
        found = docs, _impact(self.weight, times, self.norm[docs])
        if blocks is None:
            self.whole = found
        return found


def best_documents(lists: list[tuple[PostingList, int]], n_docs: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` documents with the highest sums over ``lists``, each with its number of uses, and their scores."""
    lists = sorted((x for x in lists if x[0].bound), key=lambda x: -x[0].bound * x[1])
    left = np.append(np.cumsum([x.bound * uses for x, uses in reversed(lists)])[::-1], 0)
    score, least, at = np.zeros(n_docs, dtype=np.int64), 1, 0

    def kth_best(scores: np.ndarray) -> int:
        return max(1, int(np.partition(scores, len(scores) - k)[len(scores) - k])) if len(scores) >= k else 1

    while at < len(lists) and left[at] >= least:
        docs, added = lists[at][0].read()
        score[docs] += added * lists[at][1]
        least, at = kth_best(score), at + 1
    found = np.flatnonzero(score)
    found = found[score[found] + left[at] >= least]
    if at < len(lists):
        # What each list left can add to each document found, by the block it would be in.
        block = [np.searchsorted(x.last, found) for x, _ in lists[at:]]
        bound = np.stack([np.append(x.bounds * uses, 0)[b] for (x, uses), b in zip(lists[at:], block, strict=True)])
        rest = np.append(np.cumsum(bound[::-1], axis=0)[::-1], np.zeros((1, len(found)), dtype=np.int64), axis=0)
        for i, (one, uses) in enumerate(lists[at:]):
            open_ = score[found] + rest[i] >= least
            wanted = np.unique(block[i][open_ & (bound[i] > 0)])
            if len(wanted):
                docs, added = one.read(wanted)
                seen = np.isin(docs, found[open_], assume_unique=True)
                score[docs[seen]] += added[seen] * uses
                least = max(least, kth_best(score[found]))
        found = found[score[found] >= least]
    best = found[np.lexsort((found, -score[found]))][:k]
    return best, score[best]


def search_index(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``(item, rank, key, score)``: the ``k`` best documents for each query.

    ``index`` is a stored result of ``build_index``; ``queries`` has columns
    ``item`` and ``text``. A score adds up, over the terms of the query with
    repeats, the weight of the term times a saturated count that long documents
    need more of; all of it in whole numbers. Documents with a score of 0 are
    left out; equal scores are ranked by key, a missing key last. Rows of
    ``queries`` with the same item are one query of all their different texts.
    """
    stored = table_store(index.sparkSession, "search_queries")
    size = index.where(F.col("term") == ALL_DOCS).agg(F.sum("n"), F.sum("total")).first()
    n_docs, n_terms = size[0] or 0, size[1] or 1
    words = F.explode(F.split(F.translate("text", CAPITALS, CAPITALS.lower()), SEPARATORS)).alias("term")
    asked = queries.select("item", "text").distinct().select("item", words).where("term <> ''")
    # Stored, so that its size is known: a small table goes to the index, a large one meets it in a shuffle.
    asked = stored(asked.groupBy("item", "term").agg(F.count("*").alias("uses")))
    held = index.select("term", "n").join(asked.select("term").distinct(), "term").groupBy("term").agg(F.sum("n").alias("held"))
    held = stored(held)
    weight = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * F.col("held") + 1)))
    parts = max(1, -(-queries.count() // QUERIES_AT_ONCE))
    asked = asked.withColumn("part", F.pmod(F.xxhash64("item"), F.lit(parts))).groupBy("part", "term").agg(
        F.collect_list(F.struct("item", "uses")).alias("uses")
    )
    every = asked.select("part").distinct().select("part", F.lit(ALL_DOCS).alias("term"), F.lit(None).alias("uses"))
    asked = asked.join(held, "term").select("part", "term", "uses", weight.alias("weight"))
    # The stored union is small or large as a whole, which decides how it meets the index.
    asked = stored(asked.where("weight > 0").unionByName(every.withColumn("weight", F.lit(0).cast("long"))))

    def norm_of(lengths: np.ndarray) -> np.ndarray:
        return 25 + 75 * lengths * n_docs // n_terms

    def search(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("term", "ascending"), ("last", "ascending")])
        last, n, most, shortest, weight = (rows[c].to_numpy() for c in ("last", "n", "most", "shortest", "weight"))
        packed, term = rows["postings"].to_pylist(), rows["term"].to_numpy()
        begins = np.append(np.flatnonzero(np.append(True, term[1:] != term[:-1])), len(term)).tolist()
        filled, lengths = PostingList(last[: begins[1]], n[: begins[1]], n, packed[: begins[1]], 1, last).postings()
        norm = np.zeros(filled[-1] + 1, dtype=np.int64)
        norm[filled] = norm_of(lengths)
        bounds = _impact(weight, most, norm_of(shortest))
        keys, uses = rows["keys"].slice(0, begins[1]).combine_chunks().flatten(), rows["uses"]
        by_item = defaultdict(list)
        for at, end in zip(begins[1:-1], begins[2:], strict=True):
            found = PostingList(last[at:end], n[at:end], bounds[at:end], packed[at:end], int(weight[at]), norm)
            for use in uses[at].as_py():
                by_item[use["item"]].append((found, use["uses"]))
        items, best, scores = [], [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        for item, lists in by_item.items():
            docs, score = best_documents(lists, len(norm), k)
            items += [item] * len(docs)
            best.append(np.searchsorted(filled, docs))
            scores.append(score)
        found = pa.array(items, rows.schema.field("uses").type.value_type.field("item").type)
        return pa.table({"item": found, "key": keys.take(pa.array(np.concatenate(best))), "score": np.concatenate(scores)})

    item_type, key_type = queries.schema["item"].dataType.simpleString(), index.schema["keys"].dataType.elementType.simpleString()
    found = index.select("shard", "term", "last", "n", "most", "shortest", "postings", "keys").join(asked, "term")
    heaps = found.groupBy("shard", "part").applyInArrow(search, f"item {item_type}, key {key_type}, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("key"))
    return heaps.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item", "rank", "key", "score")


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best of ``docs`` for each query, by a new index that is stored in the shared folder."""
    return search_index(table_store(docs.sparkSession, "search_index")(build_index(docs)), queries, k)
