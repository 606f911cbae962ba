"""Token counts of whole texts without shuffling a single word.

The vocabulary splits texts at white space first, so the count of a text is the
sum over its words. Frequent words have their counts in a table that every task
receives; other words are encoded once per worker and remembered.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bingewise.llm.mapping import map_texts

# Unicode's white space. str.split() also splits at these separators, which are tokens.
SEPARATORS = re.compile("[\x1c-\x1f]")
WHITE_SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")
MAX_CACHED = 500_000


def split_words(text: str | None) -> list[str]:
    if not text:
        return []
    if SEPARATORS.search(text):
        return [word for word in WHITE_SPACE.split(text) if word]
    return text.split()


class WordLengths:
    """Tokens per word: a fixed table of frequent words, and a cache of the rest."""

    def __init__(self, vocabulary: str, frequent: dict[str, int]):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks already share out the cores
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.frequent = frequent
        self.cached: dict[str, int] = {}

    def encode(self, words: list[str]) -> list[int]:
        return [len(x.ids) for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def count(self, text: str | None) -> int:
        words = split_words(text)
        rest = [word for word in words if word not in self.frequent]
        unseen = list({word for word in rest if word not in self.cached})
        if len(self.cached) + len(unseen) > MAX_CACHED:
            self.cached.clear()
            unseen = list(set(rest))
        self.cached.update(zip(unseen, self.encode(unseen), strict=True))
        known = sum(self.frequent[word] for word in words if word in self.frequent)
        return known + sum(map(self.cached.__getitem__, rest))


@lru_cache(maxsize=1)
def _word_lengths(vocabulary: str, frequent: tuple[tuple[str, int], ...]) -> WordLengths:
    """The lengths known so far, which a worker keeps from task to task."""
    return WordLengths(vocabulary, dict(frequent))


def frequent_words(docs: DataFrame, size: int = 20_000, per_task: int = 5_000) -> list[str]:
    """Words that are frequent over all texts, at most ``size`` of them.

    Each task reads all its texts and reports its ``per_task`` most frequent
    words. The choice affects the speed of counting, never a count.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(split_words(text))
                if len(found) > MAX_CACHED:
                    found = Counter(dict(found.most_common(MAX_CACHED // 10)))
        yield pd.DataFrame(found.most_common(per_task), columns=["word", "n"]).astype({"word": str, "n": int})

    counts = docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [row["word"] for row in counts.orderBy(F.desc("n"), "word").limit(size).collect()]


def count_tokens(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """``docs`` with ``text`` replaced by ``n_tokens``.

    ``vocabulary_file`` is a tokenizer file whose pre-tokenizer splits at white
    space. Counts are those of its library without added begin or end tokens;
    names of special tokens inside a text count as these tokens. A null or
    empty text has none. The file is read here and sent to the tasks.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()
    words = frequent_words(docs)
    frequent = tuple(zip(words, WordLengths(vocabulary, {}).encode(words), strict=True))

    def start() -> Callable:
        lengths = _word_lengths(vocabulary, frequent)
        return lambda texts: [lengths.count(text) for text in texts]

    return map_texts(docs, "n_tokens", "long", pa.int64(), start)
