"""Secret scanning: credentials left in texts, found through a trigram index.

Rules whose patterns imply trigrams are only tried on the texts that the index
names for them; the others are tried on every text. All of it is DataFrame
work. The joined index rows are small (a key and a few rule names), so a hot
source or a large group of copies spreads over tasks like any other rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bingewise.llm.spans import Rule, find_spans, in_order, no_spans
from bingewise.llm.trigrams import build_postings, candidates, trigram_query

ASSIGNMENT = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)

# Assignments and key ids are judged by the length of the whole match or value.
# The hexadecimal rule takes runs of 16 and more at once, which are the same
# spans as all runs less the short ones.
BASE_RULES = (
    Rule("assign", ASSIGNMENT, lambda m: F.length(F.regexp_extract(m, ASSIGNMENT, 2)) >= 12),
    Rule("access", r"AKIA[A-Z0-9]++", lambda m: F.length(m) >= 18),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{16,}+"),
)

# Published prefixes of tokens that common services issue.
TOKEN_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}+"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{20,}+"),
    Rule("payment", r"[rs]k_live_[A-Za-z0-9]{16,}+"),
    Rule("maps", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}+\.eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]++"),
)
SECRET_RULES = BASE_RULES + TOKEN_RULES


def scan_secrets(
    docs: DataFrame,
    rules: tuple[Rule, ...] = SECRET_RULES,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row ``(key, spans)`` per row of ``docs``, the spans by start.

    A null or empty text has no spans. Rows that share a key are each scanned
    by their own text. Rows without a key are not in the index; every rule is
    tried on them. Other columns are left out, whatever their names.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    if queries:
        trigrams = sorted({gram for query in queries.values() for need in query for gram in need})
        named = candidates(build_postings(docs.where("key is not null"), "key", "text", trigrams), "key", queries)
        docs = docs.join(named.hint("shuffle_hash"), "key", "left")
    else:
        docs = docs.withColumn("names", F.array().cast("array<string>"))
    spans = []
    for rank, rule in enumerate(rules):
        found = find_spans(F.col("text"), rule, rank)
        if rule.kind in queries:
            wanted = F.col("key").isNull() | F.array_contains("names", rule.kind)
            found = F.when(wanted, found).otherwise(no_spans())
        spans.append(found)
    return docs.select(F.col("key").alias(key), in_order(*spans).alias("spans"))
