"""Ranked search against scores of all documents."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from bingewise.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), term) for term in TERM.findall(text or "")]


def plain_search(docs, queries, k=10):
    counts = [(key, Counter(terms(text))) for key, text in docs]
    counts = [(key, count) for key, count in counts if count]
    total, held = sum(sum(count.values()) for _, count in counts), Counter()
    for _, count in counts:
        held.update(count.keys())
    found = []
    for item, text in queries:
        scores = []
        for key, count in counts:
            norm = 25 + 75 * sum(count.values()) * len(counts) // total
            score = 0
            for term, uses in Counter(terms(text)).items():
                if count[term]:
                    weight = math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * held[term] + 1)))
                    score += uses * weight * (1_000_000_000 * count[term] // (1000 * count[term] + 8 * norm))
            if score > 0:
                scores.append((-score, key is None, key or 0, key))
        found += [(item, rank, key, -score) for rank, (score, _, _, key) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(7)
    words = [f"w{i}" for i in range(400)] + ["Ärger", "日本", "it's"]
    odds = [1 / (i + 1) for i in range(len(words))]
    rows = [(key, " ".join(draw.choices(words, odds, k=draw.choice([1, 9, 60])))) for key in range(2000)]
    rows += [(5000 + i, rows[3][1]) for i in range(30)] + [(7, "w3 W3 w5"), (None, "w390 w391"), (None, None), (9001, ""), (9002, "?!")]
    return rows + [(9003, " ".join(draw.choices(words, odds, k=40_000)))]


def test_search_equals_scores_of_all(spark, rows, tmp_path):
    draw = random.Random(8)
    queries = [(i, " ".join(draw.choice(rows[:2000])[1].split()[:25])) for i in range(90)]
    queries += [(100, None), (101, ""), (102, "unknown"), (103, "w0 w0 w0, W1 w390"), (None, "w391 ärger Ärger"), (104, rows[3][1])]
    docs = spark.createDataFrame(rows, "key long, text string").selectExpr("*", "1 as term", "2 as score").repartition(3)
    asked, want = spark.createDataFrame(queries, "item long, text string"), plain_search(rows, queries)
    assert sorted(map(tuple, search.search(docs, asked).collect()), key=str) == want
    search.build_index(docs, shard_docs=200).write.parquet(f"{tmp_path}/index")
    found = search.search_index(spark.read.parquet(f"{tmp_path}/index"), asked)
    assert sorted(map(tuple, found.collect()), key=str) == want


def test_numbers_survive_packing():
    values = np.array([0, 1, 127, 128, 16383, 16384, 2**40, 5])
    packed, ends = search.pack(values)
    assert search.unpack(packed.tobytes()).tolist() == values.tolist()
    assert ends.tolist() == [1, 2, 3, 5, 7, 10, 16, 17]


def test_blocks_are_turned_down_before_decompression(monkeypatch):
    def postings(docs, weight):
        blocks = [docs[at : at + 128] for at in range(0, len(docs), 128)]
        packed = [search.pack(np.column_stack([np.diff(b, prepend=0), np.ones(len(b), int)]).ravel())[0].tobytes() for b in blocks]
        last, n = np.array([b[-1] for b in blocks]), np.array([len(b) for b in blocks])
        return search.PostingList(last, n, np.full(len(blocks), weight * 555_555), packed, weight, np.full(5000, 100)), 1

    unpacked = []
    monkeypatch.setattr(search, "unpack", lambda packed, unpack=search.unpack: unpacked.append(len(packed)) or unpack(packed))
    lists = [postings(np.arange(5000), 1), postings(np.arange(0, 5000, 2), 2), postings(np.array([7, 8, 4000]), 9000)]
    docs, scores = search.best_documents(lists, 5000, 2)
    assert docs.tolist() == [8, 4000]
    assert scores.tolist() == [9003 * 555_555] * 2
    assert sum(unpacked) < sum(len(part) for x, _ in lists for part in x.packed) / 5


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "key long, text string")
    queries = spark.createDataFrame([(1, "one")], "item long, text string")
    assert search.search(docs, queries).count() == 0
    assert search.search(queries.withColumnRenamed("item", "key"), queries.limit(0)).count() == 0
