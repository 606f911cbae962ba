"""The viewing log as a stream: ingest, daily title views, per-user state.

One Structured Streaming query reads the log in arrival order; every
micro-batch goes through ``foreachBatch``, which

1. keeps each session's first delivery in the batch (earliest ``logged_at``)
   and drops sessions already stored (a left-anti join on ``session_id``);
2. appends the others to the session store, one folder per month of watching,
   written through a rebalance so a batch leaves few files per month and a
   large month is split over several writers; the next steps read them there;
3. folds them into the per-user state (a new committed version);
4. advances the stream's own clock (latest ``logged_at`` seen, a one-row
   versioned state, so no batch rescans the store for it);
5. emits the daily title views of every day whose three-day lateness
   allowance has passed on that clock, reading only their months' folders.

The streaming checkpoint records which batches finished; a batch replayed
after a crash takes up the sessions already stored for it (so they are not
stored twice) and its state version, where committed (so it is not folded twice).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bingewise.functions.columns import iso_date, nan_to_null
from bingewise.operators.dedupe import keep_earliest_per_key
from bingewise.sources.schemas import WATCH_SESSIONS
from bingewise.sources.tables import read_stream
from bingewise.streaming.state import (
    committed_version,
    latest_committed,
    read_all_committed,
    write_version,
)

LATENESS_DAYS = 3
SESSION_SCHEMA = (
    "session_id string, user_id string, movie_id string, watch_date date, device_type string, quality string, "
    "is_download boolean, watch_duration_minutes double, progress_percentage double, user_rating double, "
    "logged_at timestamp"
)
STATE_SCHEMA = "user_id string, sessions bigint, minutes double, last_watch_date date, last_logged_at timestamp"
DAILY_SCHEMA = "watch_date date, movie_id string, sessions bigint, viewers bigint, minutes double"
CLOCK_SCHEMA = "clock timestamp"
SESSION_COLUMNS = [c.split()[0] for c in SESSION_SCHEMA.split(", ")]
STORE_SCHEMA = SESSION_SCHEMA + ", watch_month date"


def first_deliveries(batch: DataFrame) -> DataFrame:
    """First delivery of each session in the batch; date parsed, NaN minutes as NULL."""
    firsts = keep_earliest_per_key(batch, "session_id", "logged_at")
    return firsts.withColumns({
        "watch_date": iso_date("watch_date"),
        "watch_duration_minutes": nan_to_null("watch_duration_minutes"),
    }).select(*SESSION_COLUMNS)


def counted_for_daily(sessions: DataFrame, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Sessions logged before the end of their watch day plus the allowance."""
    deadline = (F.unix_date("watch_date") + (lateness_days + 1)) * 86400
    return sessions.where(F.col("watch_date").isNotNull() & (F.unix_seconds("logged_at") < deadline))


def daily_views(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy("watch_date", "movie_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.countDistinct("user_id").alias("viewers"),
        F.coalesce(F.sum("watch_duration_minutes"), F.lit(0.0)).alias("minutes"),
    )


def user_delta(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.coalesce(F.sum("watch_duration_minutes"), F.lit(0.0)).alias("minutes"),
        F.max("watch_date").alias("last_watch_date"),
        F.max("logged_at").alias("last_logged_at"),
    )


def merge_user_state(previous: DataFrame, delta: DataFrame) -> DataFrame:
    """Upsert by user: counts and minutes add up, latest dates win."""
    return previous.unionByName(delta).groupBy("user_id").agg(
        F.sum("sessions").cast("long").alias("sessions"),
        F.sum("minutes").alias("minutes"),
        F.max("last_watch_date").alias("last_watch_date"),
        F.max("last_logged_at").alias("last_logged_at"),
    )


class WatchStream:
    """Folders of one watch-stream deployment under ``root``."""

    def __init__(self, spark: SparkSession, root: str, lateness_days: int = LATENESS_DAYS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.sessions_dir = f"{self.root}/sessions"
        self.state_dir = f"{self.root}/user_state"
        self.daily_dir = f"{self.root}/daily_views"
        self.clock_dir = f"{self.root}/clock"
        self.checkpoint_dir = f"{self.root}/_checkpoint"
        self.lateness_days = lateness_days

    # ------------------------------------------------------------- batches
    def _store(self) -> DataFrame:
        return read_all_committed(self.spark, self.sessions_dir, STORE_SCHEMA)

    def stored_sessions(self) -> DataFrame:
        return self._store().select(*SESSION_COLUMNS)

    def stored_after(self, day: _dt.date | None) -> DataFrame:
        """Stored sessions watched after a day, or on any known day; earlier months are not read."""
        if day is None:
            return self.stored_sessions().where(F.col("watch_date").isNotNull())
        later = (F.col("watch_month") >= F.lit(day.replace(day=1))) & (F.col("watch_date") > F.lit(day))
        return self._store().where(later).select(*SESSION_COLUMNS)

    def store_new_sessions(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The sessions that this batch was the first to bring, read back from the store."""
        done = committed_version(self.spark, self.sessions_dir, batch_id)
        if done is None:
            month = F.trunc("watch_date", "month").alias("watch_month")
            new = first_deliveries(batch).select("*", month)
            if latest_committed(self.spark, self.sessions_dir):
                # A redelivery carries its session's watch day, so only the folders of the batch's months are searched.
                months = [r[0] for r in batch.select(iso_date("watch_date").alias("watch_date")).select(month).distinct().collect()]
                same_month = F.col("watch_month").isin([m for m in months if m]) | F.col("watch_month").isNull()
                new = new.join(self._store().where(same_month).select("session_id"), "session_id", "left_anti")
            done = write_version(new.hint("rebalance", "watch_month"), self.sessions_dir, batch_id, folders_by="watch_month")
        return self.spark.read.schema(STORE_SCHEMA).parquet(done).select(*SESSION_COLUMNS)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        new = self.store_new_sessions(batch, batch_id)
        if committed_version(self.spark, self.state_dir, batch_id) is None:
            prev_path = latest_committed(self.spark, self.state_dir, before=batch_id)
            prev = self.spark.read.parquet(prev_path) if prev_path else self.spark.createDataFrame([], STATE_SCHEMA)
            write_version(merge_user_state(prev, user_delta(new)), self.state_dir, batch_id)
        clock = self.advance_clock(batch, batch_id)
        self.emit_final_days(clock, batch_id)

    def advance_clock(self, batch: DataFrame, batch_id: int) -> int | None:
        """Latest ``logged_at`` seen up to this batch, in seconds since 1970 (UTC).

        A replayed batch reuses its committed value.
        """
        done = committed_version(self.spark, self.clock_dir, batch_id)
        if done is None:
            prev_path = latest_committed(self.spark, self.clock_dir, before=batch_id)
            prev = self.spark.read.parquet(prev_path) if prev_path else self.spark.createDataFrame([], CLOCK_SCHEMA)
            seen = batch.agg(F.max("logged_at").alias("clock"))
            done = write_version(prev.unionByName(seen).agg(F.max("clock").alias("clock")), self.clock_dir, batch_id)
        return self.spark.read.parquet(done).select(F.unix_seconds("clock")).first()[0]

    def emit_final_days(self, clock: int | None, batch_id: int) -> None:
        """Write the views of days whose allowance has passed and that were not emitted yet.

        Only committed versions count as emitted, so a stop in the middle of
        writing leaves its days to the next attempt.
        """
        if clock is None or committed_version(self.spark, self.daily_dir, batch_id):
            return
        today = _dt.datetime.fromtimestamp(clock, _dt.timezone.utc).date()
        last_final = today - _dt.timedelta(days=self.lateness_days + 1)
        emitted = read_all_committed(self.spark, self.daily_dir, DAILY_SCHEMA)
        done_until = emitted.agg(F.max("watch_date")).first()[0]
        days = self.stored_after(done_until).where(F.col("watch_date") <= F.lit(last_final))
        todo = counted_for_daily(days, self.lateness_days)
        if not todo.isEmpty():
            write_version(daily_views(todo), self.daily_dir, batch_id)

    # ------------------------------------------------------------------ run
    def run(self, source_path: str, files_per_batch: int | None = None) -> None:
        """Process everything available now, then stop; rerun to resume."""
        stream = read_stream(self.spark, source_path, WATCH_SESSIONS, files_per_batch)
        query = (
            stream.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", self.checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    # -------------------------------------------------------------- results
    def user_state(self) -> DataFrame:
        path = latest_committed(self.spark, self.state_dir)
        if path is None:
            return self.spark.createDataFrame([], STATE_SCHEMA)
        return self.spark.read.parquet(path).select(*[c.split()[0] for c in STATE_SCHEMA.split(", ")])

    def daily_result(self) -> DataFrame:
        """Emitted days plus the days still inside their allowance, as of now."""
        emitted = read_all_committed(self.spark, self.daily_dir, DAILY_SCHEMA)
        done_until = emitted.agg(F.max("watch_date")).first()[0]
        pending = counted_for_daily(self.stored_after(done_until), self.lateness_days)
        return emitted.unionByName(daily_views(pending))
