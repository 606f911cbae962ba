import datetime as dt

import pandas as pd
import pytest

from bingewise.functions.columns import iso_date, multi_format_date, plain_decimal, rating_bucket
from bingewise.plans import content


def test_rating_buckets_are_right_closed(spark):
    df = spark.createDataFrame([(5.5,), (7.4,), (8.8,), (0.1,), (9.9,), (None,), (7.0,), (0.0,), (10.5,)], "r double")
    got = [r[0] for r in df.select(rating_bucket("r")).collect()]
    assert got == ["5-6", "7-8", "8-9", "0-5", "9-10", None, "6-7", "0-5", None]


def test_date_parsing_is_strict(spark):
    # malformed dates as the apps sometimes write them (made up for the test)
    values = ["2024-02-29", "2025-02-30", "31/12/2024", "", "N/A", "2024-1-05", "2023/05/06", "06.05.2023", None]
    df = spark.createDataFrame([(v,) for v in values], "d string")
    iso = [r[0] for r in df.select(iso_date("d")).collect()]
    multi = [r[0] for r in df.select(multi_format_date("d")).collect()]
    assert iso == [dt.date(2024, 2, 29)] + [None] * 8
    assert multi[6] == dt.date(2023, 5, 6) and multi[7] == dt.date(2023, 5, 6) and multi[1] is None


def test_external_rating_text(spark):
    df = spark.createDataFrame([("6.8",), (" 7.5 ",), ("N/A",), ("",), (" 7,5",), (None,), ("9",)], "t string")
    assert [r[0] for r in df.select(plain_decimal("t")).collect()] == [6.8, 7.5, None, None, None, None, 9.0]


SESSION_SCHEMA = (
    "session_id string, user_id string, movie_id string, progress_percentage double, "
    "watch_duration_minutes double, imdb_rating double, is_original boolean, genre_primary string, "
    "is_active boolean, subscription_plan string"
)


def test_quality_by_origin_and_pivot(spark):
    rows = [
        ("s1", "u1", "m1", 80.0, 50.0, 8.5, True, "Drama", True, "Basic"),
        ("s2", "u2", "m2", 60.0, 30.0, 6.5, False, "Drama", False, "Basic"),
        ("s3", "u3", "m3", 40.0, 20.0, 6.5, False, "Comedy", True, "Basic"),
    ]
    df = spark.createDataFrame(rows, SESSION_SCHEMA)
    q = {(r["origin"], r["rating_bucket"]): r for r in content.quality_by_origin(df).collect()}
    assert q[("Original", "8-9")]["avg_completion"] == 80.0
    assert q[("Original", "8-9")]["avg_minutes"] == 50.0 and q[("Original", "8-9")]["sessions"] == 1
    assert q[("Licensed", "6-7")]["avg_completion"] == 50.0
    pivot = {r["rating_bucket"]: r for r in content.quality_pivot(df).collect()}
    assert pivot["8-9"]["original_completion"] == 80.0 and pivot["8-9"]["licensed_completion"] is None


def test_kpis_weight_active_share_by_session(spark):
    titles = spark.createDataFrame(
        [("m1", 8.0, True), ("m2", 9.0, True), ("m3", 6.0, False), ("m4", 7.0, None)],
        "movie_id string, imdb_rating double, is_original boolean",
    )
    sessions = spark.createDataFrame([(True,), (True,), (False,), (True,), (False,)], "is_active boolean")
    k = content.content_kpis(titles, sessions).first()
    assert (k.total_titles, k.original_titles, k.licensed_titles) == (4, 2, 2)
    assert k.avg_rating_original == 8.5 and k.avg_rating_licensed == 6.5
    assert k.active_pct == pytest.approx(60.0)


def test_yield_genre_gap_and_count_pivot(spark):
    facts = spark.createDataFrame(
        [("m1", 7.5, True, 100, 1000.0, 10, "Drama"), ("m2", 7.8, True, 200, 3000.0, 30, "Drama"),
         ("m3", 7.2, False, 150, 1500.0, 20, "Comedy"), ("m4", 5.5, False, 40, 100.0, 4, "Drama"),
         ("m5", 9.5, None, 60, 600.0, 6, "Comedy")],
        "movie_id string, imdb_rating double, is_original boolean, total_sessions bigint, "
        "total_watch_minutes double, unique_viewers bigint, genre_primary string",
    )
    y = {(r["origin"], r["rating_bucket"]): r for r in content.audience_yield(facts).collect()}
    assert y[("Original", "7-8")]["avg_sessions"] == 150.0 and y[("Original", "7-8")]["titles"] == 2
    counts = {r["genre_primary"]: (r["original_titles"], r["licensed_titles"]) for r in content.title_count_pivot(facts).collect()}
    assert counts == {"Drama": (2, 1), "Comedy": (0, 2)}
    sessions = spark.createDataFrame(
        [("Drama", True, 80.0), ("Drama", False, 70.0), ("Comedy", True, 60.0), ("Comedy", False, 65.0), ("Horror", False, 50.0)],
        "genre_primary string, is_original boolean, progress_percentage double",
    )
    gap = content.genre_gap(sessions).orderBy("position").collect()
    assert [(r.genre_primary, r.gap) for r in gap] == [("Drama", 10.0), ("Comedy", -5.0), ("Horror", None)]


def test_box_stats_quartiles_and_outliers(spark):
    values = [1, 2, 3, 4, 5, 6, 7, 8, 100]
    facts = spark.createDataFrame([(f"m{i}", v, True) for i, v in enumerate(values)], "movie_id string, total_sessions bigint, is_original boolean")
    r = content.box_stats(facts).first()
    s = pd.Series(values, dtype=float)
    assert (r.q1, r.median, r.q3) == (s.quantile(0.25), s.quantile(0.5), s.quantile(0.75))
    assert r.outliers == 1 and r.whisker_high == 8.0 and r.whisker_low == 1.0


def test_catch_all_and_null_column_helpers(spark):
    from bingewise.operators.fill import drop_columns_with_nulls, drop_incomplete_rows, fill_remaining

    df = spark.createDataFrame([(1.0, None, "a", 5.0), (None, "x", None, 7.0), (3.0, "y", "b", None)],
                               "a double, b string, c string, rating double")
    out, caught = fill_remaining(df, skip=("rating",))
    rows = out.orderBy("b").collect()
    assert caught and [r.a for r in out.collect()].count(2.0) == 1
    assert {r.b for r in rows} == {"Unknown", "x", "y"} and out.where("rating IS NULL").count() == 1
    assert drop_incomplete_rows(df, ["a", "c"]).count() == 2
    assert drop_columns_with_nulls(df).columns == []


def test_run_sql_and_head_sample(spark):
    import os

    from bingewise.sources.tables import head_sample, run_sql

    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "k int, v string")
    assert [r.v for r in run_sql(spark, {"things": df}, "SELECT v FROM things ORDER BY k").collect()] == ["a", "b", "c"]
    os.environ["BINGEWISE_TEST_SQL"] = "SELECT count(*) AS n FROM things"
    try:
        assert run_sql(spark, {"things": df}, "SELECT 1", env_var="BINGEWISE_TEST_SQL").first().n == 3
    finally:
        del os.environ["BINGEWISE_TEST_SQL"]
    assert [r.k for r in head_sample(df, 2, ["k"]).collect()] == [1, 2]
