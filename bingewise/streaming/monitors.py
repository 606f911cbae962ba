"""Streaming monitors of the search and recommendation logs.

Both keep a running per-day summary as versioned state: each micro-batch
drops rows whose id was already seen (rows equal in their id are copies),
stores what the summary needs of the rest, and folds its counts into a new
committed version.
Sums and counts are kept, so rates and means are exact at any point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bingewise.functions.columns import iso_date
from bingewise.operators.dedupe import drop_exact_repeats
from bingewise.operators.fill import nan_as_null
from bingewise.sources.schemas import REC_EVENTS, SEARCH_EVENTS
from bingewise.sources.tables import read_stream
from bingewise.streaming.state import committed_version, latest_committed, store_new_rows, write_version


class KeyedSummaryStream:
    """Dedupe by an id across batches, then fold per-group sums into state.

    Rows equal in the id are copies, so they are also equal in the few columns
    that ``observe`` keeps: only these are compared, moved and stored.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, id_col: str, state_schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.id_col = id_col
        self.rows_dir = f"{self.root}/observed_rows"
        self.state_dir = f"{self.root}/state"
        self.checkpoint_dir = f"{self.root}/_checkpoint"
        self.state_schema = state_schema

    def observe(self, rows: DataFrame) -> DataFrame:
        """The id and what the summary needs, of the rows that count."""
        raise NotImplementedError

    def summarize(self, observed: DataFrame) -> DataFrame:
        raise NotImplementedError

    def merge(self, previous: DataFrame, delta: DataFrame) -> DataFrame:
        raise NotImplementedError

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        new = store_new_rows(drop_exact_repeats(self.observe(nan_as_null(batch))), self.id_col, self.rows_dir, batch_id)
        if committed_version(self.spark, self.state_dir, batch_id) is None:
            prev_path = latest_committed(self.spark, self.state_dir, before=batch_id)
            prev = self.spark.read.parquet(prev_path) if prev_path else self.spark.createDataFrame([], self.state_schema)
            write_version(self.merge(prev, self.summarize(new)), self.state_dir, batch_id)

    def run(self, source_path: str, files_per_batch: int | None = None) -> None:
        stream = read_stream(self.spark, source_path, self.schema, files_per_batch)
        query = (
            stream.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", self.checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def state(self) -> DataFrame:
        path = latest_committed(self.spark, self.state_dir)
        return self.spark.read.parquet(path) if path else self.spark.createDataFrame([], self.state_schema)


class SearchFailureStream(KeyedSummaryStream):
    """Searches, failures and failure rate per search day."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, SEARCH_EVENTS, "search_id", "search_date date, searches bigint, failed bigint")

    def observe(self, rows: DataFrame) -> DataFrame:
        failed = F.col("clicked_result_position").isNull() & (F.col("results_returned") > 0)
        dated = rows.select("search_id", iso_date("search_date").alias("search_date"), failed.alias("failed"))
        return dated.where(F.col("search_date").isNotNull())

    def summarize(self, observed: DataFrame) -> DataFrame:
        return observed.groupBy("search_date").agg(
            F.count(F.lit(1)).alias("searches"), F.sum(F.col("failed").cast("long")).alias("failed")
        )

    def merge(self, previous: DataFrame, delta: DataFrame) -> DataFrame:
        return previous.unionByName(delta).groupBy("search_date").agg(
            F.sum("searches").cast("long").alias("searches"), F.sum("failed").cast("long").alias("failed")
        )

    def result(self) -> DataFrame:
        s = self.state()
        return s.select("search_date", "searches", "failed", (F.col("failed") / F.col("searches")).alias("failure_rate"))


class RecClickThroughStream(KeyedSummaryStream):
    """Shown, clicked, click-through and mean score per day and algorithm version."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(
            spark, root, REC_EVENTS, "recommendation_id",
            "recommendation_date date, algorithm_version string, shown bigint, clicked bigint, "
            "score_sum double, score_n bigint",
        )

    def observe(self, rows: DataFrame) -> DataFrame:
        dated = rows.select(
            "recommendation_id", iso_date("recommendation_date").alias("recommendation_date"), "algorithm_version",
            "was_clicked", "recommendation_score",
        )
        return dated.where(F.col("recommendation_date").isNotNull())

    def summarize(self, observed: DataFrame) -> DataFrame:
        return observed.groupBy("recommendation_date", "algorithm_version").agg(
            F.count(F.lit(1)).alias("shown"),
            F.sum(F.coalesce(F.col("was_clicked"), F.lit(False)).cast("long")).alias("clicked"),
            F.sum("recommendation_score").alias("score_sum"),
            F.count("recommendation_score").alias("score_n"),
        )

    def merge(self, previous: DataFrame, delta: DataFrame) -> DataFrame:
        # Grouping (not joining) on the keys keeps the NULL algorithm version as its own group.
        return previous.unionByName(delta).groupBy("recommendation_date", "algorithm_version").agg(
            F.sum("shown").cast("long").alias("shown"),
            F.sum("clicked").cast("long").alias("clicked"),
            F.sum("score_sum").alias("score_sum"),
            F.sum("score_n").cast("long").alias("score_n"),
        )

    def result(self) -> DataFrame:
        s = self.state()
        return s.select(
            "recommendation_date", "algorithm_version", "shown", "clicked",
            (F.col("clicked") / F.col("shown")).alias("ctr"),
            F.when(F.col("score_n") > 0, F.col("score_sum") / F.col("score_n")).alias("avg_score"),
        )
