"""How the sources of a language differ in their words, by sorting pointers to word starts.

Each task lays the texts of a shard side by side as the bytes that Arrow holds,
and points at the start of every word. Sorting the pointers by the words they
point at makes equal words neighbours; the length of such a run is the count of
the word. As the texts stand in the order of their groups, a run also tells the
count in each group and the number of documents. Only these runs are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bingewise.llm.storage import table_store

SHARD_BYTES = 1 << 21  # arrays beyond 4 MB can cost more time for memory than the sort itself
ROWS_AT_ONCE = 64
MATRIX_CELLS = 1 << 20
ONE = 1_000_000_000
# Letters are A-Z, a-z and every character beyond ASCII; A-Z become a-z and the rest 0.
LETTERS = np.array([c if c >= 128 or chr(c).islower() else c + 32 if chr(c).isupper() else 0 for c in range(256)], np.uint8)
RUNS = "lang string, term string, docs long, sources array<struct<source: string, n: long>>"


def _next_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Eight bytes of each word from ``starts`` on as one number, 0 after its end; ``data`` ends with eight spare bytes."""
    at_each = np.ndarray(len(data) - 7, dtype=">u8", buffer=data, strides=(1,))
    left = np.clip(ends - starts, 0, 8)
    unused = (8 * (8 - np.maximum(left, 1))).astype(np.uint64)
    found = at_each[np.minimum(starts, len(data) - 8)].astype(np.uint64)
    return np.where(left > 0, found >> unused << unused, np.uint64(0))


def sort_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of pointers by their words, equal words as they came, and whether each begins a new word.

    This is multikey quicksort with eight bytes to a key: pointers that agree so
    far form a slice, which is sorted by the next eight bytes and cut where they
    differ. Slices of one pointer, or whose words all end, are finished.
    """
    order, new = np.arange(len(starts)), np.zeros(len(starts), dtype=bool)
    new[:1] = True
    unsorted, depth = np.arange(len(starts)), 0
    while len(unsorted):
        pointers = order[unsorted]
        key = _next_bytes(data, starts[pointers] + depth, ends[pointers])
        by = np.argsort(key, kind="stable") if not depth else np.lexsort((key, np.cumsum(new[unsorted])))
        order[unsorted], key = pointers[by], key[by]
        new[unsorted[1:]] |= key[1:] != key[:-1]
        depth += 8
        slices = np.flatnonzero(new[unsorted])
        goes_on = np.logical_or.reduceat(ends[order[unsorted]] - starts[order[unsorted]] > depth, slices)
        size = np.diff(np.append(slices, len(unsorted)))
        unsorted = unsorted[np.repeat(goes_on & (size > 1), size)]
    return order, new


def count_runs(texts: pa.Array, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words with their group, count and number of texts; ``groups`` holds the rising group number of each text."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset).astype(np.int64)
    body = texts.buffers()[2]
    data = np.zeros(offsets[-1] - offsets[0] + 8, dtype=np.uint8)
    if body is not None:
        data[:-8] = LETTERS[np.frombuffer(body, np.uint8)[offsets[0] : offsets[-1]]]
    offsets -= offsets[0]
    edge = np.zeros(len(data) - 7, dtype=bool)
    edge[offsets] = True
    letter = data[:-7] != 0  # the last one is spare
    starts = np.flatnonzero(letter[:-1] & (edge[:-1] | ~np.append(False, letter[:-2])))
    ends = np.flatnonzero(letter[:-1] & (edge[1:] | ~letter[1:])) + 1
    if not len(starts):
        return starts.astype(object), starts, starts, starts
    order, new = sort_words(data, starts, ends)
    text = np.searchsorted(offsets, starts, side="right")[order] - 1
    group = groups[text]
    new[1:] |= group[1:] != group[:-1]
    runs = np.flatnonzero(new)
    new[1:] |= text[1:] != text[:-1]
    held, first = data.tobytes(), order[runs]
    words = np.empty(len(runs), dtype=object)
    words[:] = [held[start:end] for start, end in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
    return words, group[runs], np.diff(np.append(runs, len(order))), np.add.reduceat(new.astype(np.int64), runs)


def _count_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def count() -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks().sort_by([("lang", "ascending"), ("source", "ascending")])
        text, lang, source = (table[name].combine_chunks() for name in ("text", "lang", "source"))
        text, lang, source = (x.chunk(0) if isinstance(x, pa.ChunkedArray) else x for x in (text, lang, source))
        new_lang = np.append(True, pc.not_equal(lang[1:], lang[:-1]).to_numpy(zero_copy_only=False))
        new_source = np.append(True, pc.not_equal(source[1:], source[:-1]).to_numpy(zero_copy_only=False))
        firsts = np.flatnonzero(new_lang | new_source)  # the first text of each group
        words, group, n, docs = count_runs(text, np.cumsum(new_lang | new_source) - 1)
        in_lang = np.cumsum(new_lang)[firsts][group]
        rows = np.flatnonzero(np.append(True, (words[1:] != words[:-1]) | (in_lang[1:] != in_lang[:-1]))[: len(words)])
        sources = pa.StructArray.from_arrays([source.take(pa.array(firsts[group])), pa.array(n)], ["source", "n"])
        columns = {
            "lang": lang.take(pa.array(firsts[group[rows]])),
            "term": pa.array(words[rows], pa.binary()).cast(pa.string()),
            "docs": pa.array(np.add.reduceat(docs, rows) if len(rows) else docs),
            "sources": pa.ListArray.from_arrays(pa.array(np.append(rows, len(words)).astype(np.int32)), sources),
        }
        return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            held.append(batch.slice(at, ROWS_AT_ONCE))
            size += held[-1].nbytes
            if size >= SHARD_BYTES:
                yield count()
                held, size = [], 0
    if held:
        yield count()


def _share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term in billionths, plus 1, in whole numbers of any size."""
    wide = "decimal(38,0)"
    share = F.call_function("div", (n + 2).cast(wide) * F.lit(ONE).cast(wide), (total + 2 * terms).cast(wide))
    return (1 + share).cast("long")


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _compare(key: tuple, shares: pa.Table, sources: pa.Table) -> pa.Table:
    """Summed distances between all sources of a language over some of its terms."""
    place = np.argsort(sources["at"].to_numpy())
    absent = sources["absent"].to_numpy()[place]
    total = np.zeros((len(absent), len(absent)), dtype=np.int64)
    term = shares["term"].combine_chunks().dictionary_encode()
    term = (term.chunk(0) if isinstance(term, pa.ChunkedArray) else term).indices.to_numpy()
    by_term = np.argsort(term, kind="stable")
    term, column, share = term[by_term], shares["place"].to_numpy()[by_term], shares["share"].to_numpy()[by_term]
    step, n_terms = max(1, MATRIX_CELLS // len(absent)), int(term.max(initial=-1)) + 1
    for start in range(0, n_terms, step):
        rows = slice(*np.searchsorted(term, [start, start + step]))
        p = np.tile(absent, (min(step, n_terms - start), 1))
        p[term[rows] - start, column[rows]] = share[rows]
        for at in range(len(absent)):
            one = p[:, at : at + 1]
            total[at] += ((one - p) ** 2 // (one + p)).sum(axis=0)
    a, b = (x.ravel().astype(np.int32) for x in np.indices(total.shape))
    lang = pa.array([key[0].as_py()] * len(a), pa.string())
    return pa.table({"lang": lang, "a": a, "b": b, "value": total.ravel()})


def audit_sources(docs: DataFrame, min_docs: int = 10, top: int = 10, slice_terms: int = 1 << 14) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: what sets each source of a language apart.

    ``docs`` has columns ``text``, ``lang`` and ``source``; null reads as empty
    and other columns are ignored. Terms are runs of letters that occur in at
    least ``min_docs`` documents of the language. Shares of terms are smoothed
    and compared by (p - q)² / (p + q). The part ``pair`` ranks all other
    sources of the language by their distance over all terms; ``term`` ranks up
    to ``top`` terms that the source has more often than its language. A source
    without terms is compared all the same; repeated rows count as often as
    they come. An empty table gives an empty result.
    """
    stored = table_store(docs.sparkSession, "source_audit")
    docs = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("text", "lang", "source")))
    # One shuffle by term serves all steps up to the stored table; most terms are rare and end here.
    runs = docs.mapInArrow(_count_shards, RUNS).repartition("lang", "term")
    of_term = Window.partitionBy("lang", "term")
    runs = runs.withColumn("docs", F.sum("docs").over(of_term)).where(F.col("docs") >= min_docs)
    counts = runs.select("lang", "term", F.inline("sources")).groupBy("lang", "term", "source").agg(F.sum("n").alias("n"))
    terms = counts.withColumn("n_lang", F.sum("n").over(of_term)).withColumn(
        "once", (F.row_number().over(of_term.orderBy("source")) == 1).cast("long")
    )
    terms = stored(terms)

    in_lang = terms.groupBy("lang").agg(F.sum("once").alias("terms"), F.sum(F.col("once") * F.col("n_lang")).alias("all_lang"))
    in_source = terms.groupBy("lang", "source").agg(F.sum("n").alias("all"))
    groups = docs.select("lang", "source").distinct().join(in_source, ["lang", "source"], "left").join(in_lang, "lang", "left")
    groups = groups.na.fill(0, ["all", "terms", "all_lang"])
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = stored(groups.withColumn("place", place))

    shares = terms.join(groups, ["lang", "source"]).withColumn("share", _share(F.col("n"), F.col("all"), F.col("terms")))
    usual = _share(F.col("n_lang"), F.col("all_lang"), F.col("terms"))
    telling = shares.withColumn("usual", usual).where("share > usual").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        _distance(F.col("share"), F.col("usual")).alias("value"),
    )
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    telling = telling.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top)

    slices = F.ceil(F.col("terms") / slice_terms)
    parts = shares.select("lang", F.pmod(F.xxhash64("term"), slices).alias("slice"), "term", "place", "share")
    sources = groups.where("terms > 0").select(
        "lang", F.explode(F.sequence(F.lit(0).cast("long"), slices - 1)).alias("slice"), F.col("place").alias("at"),
        _share(F.lit(0), F.col("all"), F.col("terms")).alias("absent"),
    )
    compared = parts.groupBy("lang", "slice").cogroup(sources.groupBy("lang", "slice")).applyInArrow(
        _compare, "lang string, a int, b int, value long"
    )
    sums = compared.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    one = groups.select("lang", "source", F.col("place").alias("a"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("place").alias("b"))
    pairs = one.join(other, "lang").where("a <> b").join(sums, ["lang", "a", "b"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).cast("long").alias("value")
    )
    return pairs.withColumn("rank", F.row_number().over(ranked)).unionByName(telling)
