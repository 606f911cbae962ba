"""A text corpus made ready for training, stage by stage.

Each stage takes ``(spark, docs, data_dir)``: the documents that the stage
before it kept, and the folder with the tables it learns from or compares with.
The stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bingewise.llm import decontamination, personal_data, pieces, quality_rules, similarity
from bingewise.llm.storage import table_store
from bingewise.session import new_run_dir
from bingewise.sources.tables import table_path


def _with_row_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a unique ``__row``, as ids may be null or repeated.

    The key is the number of the row's file and its place there, so each read
    finds the same keys and no text is copied. Documents that don't come
    straight from Parquet files are written to such files first.
    """
    store = table_store(spark, "corpus_rows")
    try:
        place = docs.metadataColumn("_metadata")
        docs.select(place["row_index"])
    except AnalysisException:
        docs = store(docs)
        place = docs.metadataColumn("_metadata")
    number = F.row_number().over(Window.orderBy("__file")).cast("long").alias("__number")
    files = store(docs.select(place["file_path"].alias("__file")).distinct().select("__file", number))
    rows = docs.select("*", place["file_path"].alias("__file"), place["row_index"].alias("__index")).join(files, "__file")
    return rows.withColumn("__row", F.shiftleft("__number", 40) + F.col("__index")).select(*docs.columns, "__row")


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the basic limits or a learned quality rule."""
    rows = _with_row_keys(spark, docs)
    labels = spark.read.parquet(table_path(data_dir, "labels")).select("doc_id", F.col("quality").alias("label"))
    labels = rows.select("doc_id", F.col("__row").alias("key")).join(labels, "doc_id").select("key", "label")
    judged = quality_rules.judge_quality(rows.select(F.col("__row").alias("key"), "text"), labels)
    good = judged.where("not base_failed and rule = 0").select(F.col("key").alias("__row"))
    return rows.join(good, "__row", "left_semi").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: that with the smallest id, if any has one."""
    rows = _with_row_keys(spark, docs)
    groups = similarity.similar_groups(rows.select(F.col("__row").alias("key"), "text"))
    members = groups.join(rows.select(F.col("__row").alias("key"), "doc_id"), "key")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    first = members.groupBy("component").agg(F.min(order).alias("first")).select(F.col("first.key").alias("__row"))
    return rows.join(first, "__row", "left_semi").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    items = spark.read.parquet(table_path(data_dir, "benchmark")).select(F.col("item_id").alias("item"), "text")
    return decontamination.find_passages(docs, items).where(F.size("ranges") == 0).select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets, and count the characters anew."""
    clean = personal_data.redact(docs, personal_data.fit_span_model(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as piece ids, in place of their texts."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_texts(docs, model)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_copies", keep_one_of_near_copies),
    ("benchmark_passages", drop_benchmark_passages),
    ("personal_data", redact_personal_data),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written and read again."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
