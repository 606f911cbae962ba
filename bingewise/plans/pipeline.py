"""One object per run that reads the raw exports once and builds each derived
table at most once, so a report that needs cleaned sessions, titles and
features plans each of them a single time."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from bingewise.operators.report import RowCounter
from bingewise.plans import cleaning, content, features, labels
from bingewise.sources.tables import read_table

DEFAULT_SNAPSHOT = "2025-12-31"
EVENT_TABLES = ("watch_sessions", "rec_events", "search_events", "title_reviews")


class ServiceData:
    """Raw and cleaned tables of one data folder, plus the per-user features."""

    def __init__(self, spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_SNAPSHOT, report: bool = False):
        """``report`` attaches row-count observations to the cleaning plans; they
        ride along with the job that writes the cleaned tables."""
        self.spark = spark
        self.report = report
        self.data_dir = data_dir
        self.snapshot = snapshot
        self.counters: dict[str, RowCounter] = {}
        self._raw: dict[str, DataFrame] = {}
        self._medians: dict[str, dict] = {}

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_table(self.spark, self.data_dir, name)
        return self._raw[name]

    def _counter(self, name: str) -> RowCounter | None:
        if not self.report:
            return None
        self.counters[name] = RowCounter(name)
        return self.counters[name]

    def use_stored(self, name: str, table: DataFrame) -> DataFrame:
        """Take the stored copy of a derived table; those built from it later read the copy."""
        self.__dict__[name] = table
        return table

    # parents of the event logs
    @cached_property
    def user_ids(self) -> DataFrame:
        return cleaning.eligible_user_ids(self.raw("subscribers"))

    @cached_property
    def movie_ids(self) -> DataFrame:
        return cleaning.normalize_column_names(self.raw("titles")).select("movie_id")

    def prepare_medians(self, *tables: str) -> None:
        """Compute the fill values of several tables together, where not yet known."""
        missing = [table for table in tables if table not in self._medians]
        if missing:
            self._medians |= cleaning.cleaning_medians(self.raw, missing)

    def medians(self, table: str) -> dict[str, float | None]:
        """Fill values of one table; reads that table alone unless they were prepared."""
        self.prepare_medians(table)
        return self._medians[table]

    # cleaned tables
    @cached_property
    def subscribers(self) -> DataFrame:
        return cleaning.clean_subscribers(self.raw("subscribers"), self._counter("subscribers"))

    @cached_property
    def titles(self) -> DataFrame:
        return cleaning.clean_titles(
            self.raw("titles"), self.raw("title_ratings_ext"), self._counter("titles"), self.medians("titles")
        )

    @cached_property
    def watch_sessions(self) -> DataFrame:
        return cleaning.clean_watch_sessions(
            self.raw("watch_sessions"), self.user_ids, self.movie_ids, self._counter("watch_sessions"),
            self.medians("watch_sessions"),
        )

    @cached_property
    def unfilled_sessions(self) -> DataFrame:
        """Sessions of known accounts, without filled values and with unknown titles left in.

        For aggregates per title: they check the title after the sessions are
        reduced, so that the sessions of a hit are never shuffled to one task.
        """
        return cleaning.clean_watch_sessions(self.raw("watch_sessions"), self.user_ids, None, medians={})

    @cached_property
    def rec_events(self) -> DataFrame:
        return cleaning.clean_rec_events(
            self.raw("rec_events"), self.user_ids, self.movie_ids, self._counter("rec_events"),
            self.medians("rec_events"),
        )

    @cached_property
    def search_events(self) -> DataFrame:
        return cleaning.clean_search_events(
            self.raw("search_events"), self.user_ids, self._counter("search_events"), self.medians("search_events")
        )

    @cached_property
    def title_reviews(self) -> DataFrame:
        return cleaning.clean_title_reviews(
            self.raw("title_reviews"), self.user_ids, self.movie_ids, self._counter("title_reviews"),
            self.medians("title_reviews"),
        )

    def cleaned_table(self, name: str) -> DataFrame:
        """One cleaned table, built without reading tables that it does not depend on."""
        return getattr(self, name)

    def cleaned(self) -> dict[str, DataFrame]:
        self.prepare_medians("titles", *EVENT_TABLES)
        return {
            "subscribers": self.subscribers,
            "titles": self.titles,
            "watch_sessions": self.watch_sessions,
            "rec_events": self.rec_events,
            "search_events": self.search_events,
            "title_reviews": self.title_reviews,
        }

    # per-user features and labels
    @cached_property
    def features(self) -> DataFrame:
        self.prepare_medians(*EVENT_TABLES)
        return features.build_churn_features(
            self.subscribers, self.watch_sessions, self.rec_events, self.search_events,
            self.title_reviews, self.snapshot,
        )

    @cached_property
    def labels(self) -> DataFrame:
        return labels.churn_labels(self.features)

    # facts of the content report
    @cached_property
    def session_facts(self) -> DataFrame:
        self.prepare_medians("titles", *EVENT_TABLES)
        return content.content_sessions(self.watch_sessions, self.titles, self.features)

    @cached_property
    def title_facts(self) -> DataFrame:
        self.prepare_medians("titles", "watch_sessions")
        sessions = cleaning.fill_medians(self.unfilled_sessions, self.medians("watch_sessions"))
        return content.content_titles(sessions, self.titles)
