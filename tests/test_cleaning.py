import pytest
from pyspark.sql import functions as F

from bingewise.plans import cleaning, cleaning_sql
from bingewise.plans.pipeline import ServiceData
from tests.compare import assert_same_rows

CASES = [
    ("subscribers", cleaning_sql.CLEAN_SUBSCRIBERS_SQL, ["user_id"]),
    ("titles", cleaning_sql.CLEAN_TITLES_SQL, ["movie_id"]),
    ("watch_sessions", cleaning_sql.CLEAN_WATCH_SESSIONS_SQL, ["session_id"]),
    ("rec_events", cleaning_sql.CLEAN_REC_EVENTS_SQL, ["recommendation_id"]),
    ("search_events", cleaning_sql.CLEAN_SEARCH_EVENTS_SQL, ["search_id"]),
    ("title_reviews", cleaning_sql.CLEAN_TITLE_REVIEWS_SQL, ["review_id"]),
]


@pytest.mark.parametrize("table,sql,key", CASES)
def test_cleaned_table_matches_sql(spark, sf_dir, duck, table, sql, key):
    data = ServiceData(spark, sf_dir)
    assert_same_rows(data.cleaned()[table], duck, sql, key=key)


@pytest.mark.parametrize("table,sql,key", CASES)
def test_cleaned_table_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, table, sql, key):
    data = ServiceData(spark, odd_dir)
    assert_same_rows(data.cleaned()[table], duck_odd, sql, key=key)


def test_rating_fill_summary(spark, odd_dir, duck_odd):
    data = ServiceData(spark, odd_dir)
    got = cleaning.rating_fill_summary(data.raw("titles"), data.raw("title_ratings_ext"))
    assert_same_rows(got, duck_odd, cleaning_sql.RATING_FILL_SUMMARY_SQL)


def test_cleaned_keys_are_unique_and_text_filled(spark, odd_dir):
    data = ServiceData(spark, odd_dir)
    subs = data.subscribers
    assert subs.count() == subs.select("user_id").distinct().count()
    text = [f.name for f in subs.schema.fields if f.dataType.simpleString() == "string"]
    assert subs.where(F.greatest(*[F.col(c).isNull() for c in text])).count() == 0
    watch = data.watch_sessions
    assert watch.count() == watch.select("session_id").distinct().count()


def test_column_names_are_normalized(spark):
    # untidy headers as a spreadsheet export might write them
    df = spark.createDataFrame([(1, "a")], "` User ID ` int, `Watch Date` string")
    assert cleaning.normalize_column_names(df).columns == ["user_id", "watch_date"]


def test_nan_does_not_pass_range_rules(spark):
    rows = [("u1", float("nan"), 1.0, 1.0), ("u2", 30.0, 1.0, 0.0), ("u3", 30.0, None, 1.0), ("u4", 30.0, 2.0, -1.0)]
    df = spark.createDataFrame(rows, "user_id string, age double, household_size double, monthly_spend double")
    assert sorted(r.user_id for r in cleaning.eligible_user_ids(df).collect()) == ["u2"]
