"""The source audit against plain counts, and the pointer sort against sorted words."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from bingewise.llm.divergence import audit_sources, count_runs

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), term) for term in TERM.findall(text or "")]


def plain_audit(rows, min_docs, top):
    groups, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        groups[lang or "", source or ""].update(terms(text))
        docs[lang or ""].update(set(terms(text)))
    found = []
    for lang, source in groups:
        kept = {term for term, n in docs[lang].items() if n >= min_docs}
        others = [other for of, other in groups if of == lang]

        def shares(counts, kept=kept):
            total = sum(counts[term] for term in kept) + 2 * len(kept)
            return {term: 1 + 1_000_000_000 * (counts[term] + 2) // total for term in kept}

        def distance(p, q):
            return (p - q) ** 2 // (p + q)

        p, usual = shares(groups[lang, source]), shares(sum((groups[lang, other] for other in others), Counter()))
        pair = []
        for other in others:
            q = shares(groups[lang, other])
            if other != source:
                pair.append((-sum(distance(p[term], q[term]) for term in kept), other.encode()))
        term = [
            (-distance(p[term], usual[term]), term.encode()) for term in kept
            if groups[lang, source][term] and p[term] > usual[term]
        ]
        for part, items in (("pair", sorted(pair)), ("term", sorted(term)[:top])):
            found += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)]
    return sorted(found)


def test_audit_equals_plain_counts(spark):
    draw = random.Random(3)
    words = ["Über", "the", "river", "a", "internationally", "internationalism", "日本語", "é", "don't", "x1y", "THE"]
    rows = [
        (" ".join(draw.choices(words, k=draw.randint(0, 30))), draw.choice(["en", "de", None]), draw.choice(["a", "b", "ß", None]))
        for _ in range(300)
    ]
    rows += [(None, "en", "empty"), ("", "xx", "alone"), ("one", "xx", "other"), ("w" * 9000 + " the", "en", "a")] * 2
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    for slice_terms in (1 << 14, 2):
        audit = audit_sources(docs.selectExpr("*", "1 as term", "2 as n").repartition(5), 4, 3, slice_terms)
        assert sorted(map(tuple, audit.collect())) == plain_audit(rows, 4, 3)


def test_equal_words_form_runs():
    draw = random.Random(4)
    texts = [" ".join("".join(draw.choices("aB", k=draw.choice([1, 7, 8, 9, 16, 17, 30]))) for _ in range(40)) for _ in range(50)]
    texts += ["", "ends", "Starts", "a" * 100, "a" * 101, None, "a" * 100 + "!"]
    groups = np.arange(len(texts)) // 10
    words, group, n, docs = count_runs(pa.array(["skipped", *texts])[1:], groups)
    want, in_docs = Counter(), Counter()
    for text, of in zip(texts, groups.tolist(), strict=True):
        want.update((term.encode(), of) for term in terms(text))
        in_docs.update({(term.encode(), of) for term in terms(text)})
    keys = list(zip(words, group.tolist(), strict=True))
    assert dict(zip(keys, n.tolist(), strict=True)) == want
    assert dict(zip(keys, docs.tolist(), strict=True)) == in_docs
    assert keys == sorted(keys)


def test_an_empty_table_has_nothing_to_compare(spark):
    assert audit_sources(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
