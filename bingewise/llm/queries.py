"""The corpus operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)``, reads ``<data_dir>/<table>.parquet``
and returns one row per row of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bingewise.llm import (
    decontamination,
    divergence,
    mixing,
    pages,
    personal_data,
    pieces,
    quality_model,
    quality_rules,
    search,
    secret_scan,
    similarity,
    token_counts,
    toxicity,
)
from bingewise.llm.labelled import in_fold
from bingewise.llm.spans import as_text, count_kind
from bingewise.sources.tables import table_path


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "labels"))


def _span_digest(found: DataFrame, base_kinds: list[str]) -> DataFrame:
    """Counts per base kind, a digest of the base spans, and all spans as text."""
    base: Column = F.filter("spans", lambda s: s["kind"].isin(base_kinds))
    return found.select(
        "doc_id",
        *(count_kind(F.col("spans"), kind).alias(f"n_{kind}") for kind in base_kinds),
        F.sha2(as_text(base), 256).alias("base_sha256"),
        as_text(F.col("spans")).alias("spans"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds passwords, keys and tokens."""
    found = secret_scan.scan_secrets(_documents(spark, data_dir))
    return _span_digest(found, [rule.kind for rule in secret_scan.BASE_RULES])


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds mail and network addresses, card and phone numbers."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.fit_span_model(docs))
    return _span_digest(found, [rule.kind for rule in personal_data.BASE_RULES])


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of each document, and whether fixed limits and learned rules keep it."""
    docs = _documents(spark, data_dir).select(F.col("doc_id").alias("key"), "text")
    labels = _labels(spark, data_dir).select(F.col("doc_id").alias("key"), F.col("quality").alias("label"))
    return quality_rules.judge_quality(docs, labels).select(
        F.col("key").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("rule") == 0)).alias("kept"), "rule",
    )


def _with_verdict(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select(
        F.col("key").alias("doc_id"), held_out.alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is of good quality; a fifth is held out of the fit."""
    docs = _documents(spark, data_dir).select(F.col("doc_id").alias("key"), "text")
    held_out = in_fold(F.col("key"), 5, 0)
    labels = _labels(spark, data_dir).select(F.col("doc_id").alias("key"), F.col("quality").alias("label"))
    weights = quality_model.fit_quality_model(docs, labels.where(~held_out))
    return _with_verdict(quality_model.score_quality(docs, weights), held_out)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is toxic; a quarter is held out of the fit."""
    docs = _documents(spark, data_dir).select(F.col("doc_id").alias("key"), "text")
    held_out = in_fold(F.col("key"), 4, 2)
    labels = _labels(spark, data_dir).select(F.col("doc_id").alias("key"), F.col("toxic").alias("label"))
    model = toxicity.fit_toxicity_model(docs, labels.where(~held_out))
    return _with_verdict(toxicity.score_toxicity(docs, model), held_out)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 2048 tokens."""
    docs = _documents(spark, data_dir).select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    )
    counts = token_counts.count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    docs = _documents(spark, data_dir).select(F.col("doc_id").alias("key"), "text")
    groups = similarity.similar_groups(docs, size=3, percent=90)
    return groups.select(F.col("key").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    items = spark.read.parquet(table_path(data_dir, "benchmark")).select(F.col("item_id").alias("item"), "text")
    found = decontamination.find_passages(docs, items)
    names = F.array_sort(F.transform("items", lambda item: item.cast("string")))
    n_hit = decontamination.covered_words(F.col("ranges"))
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of each document, and whether they decode to exactly its text."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = pieces.encode_texts(docs.withColumn("hash", F.xxhash64(F.coalesce("text", F.lit("")))), model)
    decoded = pieces.decode_texts(encoded.withColumn("piece_ids", F.col("ids")), model)
    return decoded.select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids",
        (F.xxhash64("text") == F.col("hash")).alias("lossless"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of each web page."""
    source = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url", "html")
    text = F.col("main_text")
    return pages.extract_main_text(source).select(
        "page_id", "url", text.alias("text"), F.length(text).cast("long").alias("n_chars")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix by source weights takes of each document.

    The mix has one and a half times the words of all documents; the sources
    weigh 3, 1 and 2 in turn, in the order of their names, one without a name last.
    """
    docs = _documents(spark, data_dir)
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weights = docs.select("source").distinct().select(
        "source", F.element_at(F.array(*map(F.lit, (3, 1, 2))), (place - 1) % 3 + 1).alias("weight")
    )
    n_words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    mix = mixing.mix_sources(docs.select(F.col("doc_id").alias("key"), "source", n_words.alias("size")), weights)
    return mix.select(F.col("key").alias("doc_id"), "size", "source_size", "target", "taken")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that mark each of them."""
    return divergence.audit_sources(_documents(spark, data_dir))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that best match the words of each benchmark item."""
    docs = _documents(spark, data_dir).select(F.col("doc_id").alias("key"), "text")
    items = spark.read.parquet(table_path(data_dir, "benchmark")).select(F.col("item_id").alias("item"), "text")
    return search.search(docs, items).select(F.col("item").alias("item_id"), "rank", F.col("key").alias("doc_id"), "score")
