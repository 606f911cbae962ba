"""Each job reads only the exports that its result depends on."""

import os

import pytest

from bingewise import jobs

CATALOGUE = ["titles", "title_ratings_ext"]
VIEWING = ["subscribers", "titles", "watch_sessions"]
TITLE_REPORT = [*VIEWING, "title_ratings_ext"]
CASES = [
    (jobs.clean_subscribers, ["subscribers"]),
    (jobs.clean_titles, CATALOGUE),
    (jobs.clean_watch_sessions, VIEWING),
    (jobs.clean_rec_events, ["subscribers", "titles", "rec_events"]),
    (jobs.clean_search_events, ["subscribers", "search_events"]),
    (jobs.clean_title_reviews, ["subscribers", "titles", "title_reviews"]),
    (jobs.latest_watch_date, VIEWING),
    (jobs.trending_titles_weekly, VIEWING),
    (jobs.highly_rated_titles, CATALOGUE),
    (jobs.rating_bucket_sentiment, [*CATALOGUE, "subscribers", "title_reviews"]),
    (jobs.legacy_engagement_features, TITLE_REPORT),
    (jobs.approx_genre_watch_quantiles, TITLE_REPORT),
    (jobs.content_titles, TITLE_REPORT),
    (jobs.content_box_stats, TITLE_REPORT),
    (jobs.content_rating_vs_yield, TITLE_REPORT),
    (jobs.content_yield, TITLE_REPORT),
    (jobs.content_top_titles, TITLE_REPORT),
    (jobs.content_title_count_pivot, TITLE_REPORT),
]


@pytest.mark.parametrize("job,tables", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_needs_only_its_tables(spark, odd_dir, tmp_path, job, tables):
    for table in tables:
        os.symlink(f"{odd_dir}/{table}.parquet", tmp_path / f"{table}.parquet")
    assert not job(spark, str(tmp_path)).isEmpty()
