"""Quality classifier: logistic regression on hashed word n-grams.

Words and marks are hashed alone and in pairs into a fixed number of buckets;
a text is the vector of its counts, scaled to length one. The weights follow
the regularised leader (FTRL-proximal) row by row on shards of a bounded
sample, and the shards' weights are averaged. A score is one sparse dot product.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bingewise.llm.labelled import labelled_sample
from bingewise.llm.mapping import map_texts

BUCKETS = 1 << 18
REPEATED = 1  # bucket of all pairs of one word with itself
TOKEN = re.compile(r"\w+|[^\w\s]+")
MAX_CACHED = 500_000


class TokenHashes(dict):
    """Hash of each token, remembered while there is room."""

    def __missing__(self, token: str) -> int:
        if len(self) >= MAX_CACHED:
            self.clear()
        value = self[token] = zlib.crc32(token.encode())
        return value


def hashed_ngrams(text: str | None, hashes: TokenHashes) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words and word pairs of the whole text, and their values.

    Bucket 0 is the constant term, all that an empty or null text has.
    """
    words = np.fromiter(map(hashes.__getitem__, TOKEN.findall(text or "")), dtype=np.int64)
    pairs = np.where(words[:-1] == words[1:], REPEATED, (words[:-1] * 31 + words[1:] * 17) % (BUCKETS - 2) + 2)
    buckets, counts = np.unique(np.concatenate([words % (BUCKETS - 2) + 2, pairs]), return_counts=True)
    values = counts / max(1.0, np.sqrt(np.square(counts, dtype=float).sum()))
    return np.append(buckets, 0), np.append(values, 1.0)


def follow_the_leader(
    rows: Iterable[tuple[np.ndarray, np.ndarray, int]],
    epochs: int = 4, rate: float = 0.5, l1: float = 1e-4, l2: float = 1e-4,
) -> np.ndarray:
    """Weights after ``epochs`` FTRL-proximal passes over ``(buckets, values, label)``."""
    rows = list(rows)
    lead, squares = np.zeros(BUCKETS), np.zeros(BUCKETS)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > l1, -(z - np.sign(z) * l1) / ((1 + np.sqrt(n)) / rate + l2), 0.0)

    for _ in range(epochs):
        for buckets, values, label in rows:
            n = squares[buckets]
            w = weights(lead[buckets], n)
            slope = (1 / (1 + np.exp(-w @ values)) - label) * values
            grown = n + slope * slope
            lead[buckets] += slope - (np.sqrt(grown) - np.sqrt(n)) / rate * w
            squares[buckets] = grown
    return weights(lead, squares)


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, shards: int = 4) -> np.ndarray:
    """Fit on about ``max_rows`` labelled texts; columns ``key``, ``text`` and ``key``, ``label``.

    Without labelled texts all weights are 0 and every score is one half.
    """

    def fit_shard(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = TokenHashes()
        rows = [(*hashed_ngrams(t, hashes), y) for b in batches for t, y in zip(b["text"], b["label"], strict=True)]
        if rows:
            weights = follow_the_leader(rows)
            used = np.flatnonzero(weights)
            yield pd.DataFrame({"bucket": used, "weight": weights[used]})

    sample = labelled_sample(docs, labels, max_rows).repartition(shards, F.xxhash64("key"))
    parts = sample.select("text", "label").mapInPandas(fit_shard, "bucket long, weight double")
    mean = parts.groupBy("bucket").agg(F.sum("weight") / shards).toPandas()
    weights = np.zeros(BUCKETS)
    weights[mean.iloc[:, 0].to_numpy(dtype=int)] = mean.iloc[:, 1].to_numpy(dtype=float)
    return weights


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with ``text`` replaced by ``score``: the probability of label 1 for the whole text."""
    weights = weights.astype(np.float32)

    def start() -> Callable:
        hashes = TokenHashes()

        def score(texts: list[str | None]) -> np.ndarray:
            sums = [weights[b] @ v for b, v in (hashed_ngrams(t, hashes) for t in texts)]
            return 1 / (1 + np.exp(-np.array(sums, dtype=float)))

        return score

    return map_texts(docs, "score", "double", pa.float64(), start)
