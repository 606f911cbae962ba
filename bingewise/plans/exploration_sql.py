"""Reference SQL (DuckDB dialect) for the exploratory feature jobs and the
table profiles, over the raw tables registered under their own names."""

from bingewise.plans.cleaning_sql import CLEANED_CTES, _num
from bingewise.sources.schemas import CLEANED_TABLES, RAW_SCHEMAS

USER_ACTIVITY_SUMMARY_SQL = f"""
WITH {CLEANED_CTES},
subs AS (SELECT DISTINCT user_id, age, monthly_spend, is_active FROM subs_src),
cat AS (SELECT movie_id, any_value(imdb_rating) AS imdb_rating FROM titles_dedup GROUP BY movie_id),
w AS (
  SELECT user_id, sum(watch_duration_minutes) AS watch_minutes, avg(progress_percentage) AS avg_progress,
         count(*) AS session_count, avg(user_rating) AS avg_user_rating
  FROM watch_first GROUP BY user_id),
t AS (
  SELECT w.user_id, avg(c.imdb_rating) AS avg_title_rating, count(DISTINCT w.movie_id) AS distinct_titles
  FROM watch_first w LEFT JOIN cat c ON w.movie_id = c.movie_id GROUP BY w.user_id),
s AS (
  SELECT user_id, count(*) AS search_count, avg(results_returned) AS avg_results,
         avg(clicked_result_position) AS avg_click_position, avg(search_duration_seconds) AS avg_search_seconds,
         avg(CAST(had_typo AS DOUBLE)) AS typo_rate, avg(CAST(used_filters AS DOUBLE)) AS filter_rate
  FROM search_dedup GROUP BY user_id),
r AS (
  SELECT user_id, count(*) AS rec_count, avg(recommendation_score) AS avg_rec_score,
         avg(CAST(was_clicked AS DOUBLE)) AS rec_ctr
  FROM rec_dedup GROUP BY user_id),
v AS (
  SELECT user_id, count(*) AS review_count, avg(rating) AS avg_review_rating, avg(sentiment_score) AS avg_sentiment,
         avg(CAST(is_verified_watch AS DOUBLE)) AS verified_rate
  FROM review_dedup GROUP BY user_id)
SELECT u.user_id, coalesce(u.age, 0.0) AS age, coalesce(u.monthly_spend, 0.0) AS monthly_spend, u.is_active,
       coalesce(w.watch_minutes, 0.0) AS watch_minutes, coalesce(w.avg_progress, 0.0) AS avg_progress,
       coalesce(w.session_count, 0) AS session_count, coalesce(w.avg_user_rating, 0.0) AS avg_user_rating,
       coalesce(t.avg_title_rating, 0.0) AS avg_title_rating, coalesce(t.distinct_titles, 0) AS distinct_titles,
       coalesce(s.search_count, 0) AS search_count, coalesce(s.avg_results, 0.0) AS avg_results,
       coalesce(s.avg_click_position, 0.0) AS avg_click_position,
       coalesce(s.avg_search_seconds, 0.0) AS avg_search_seconds, coalesce(s.typo_rate, 0.0) AS typo_rate,
       coalesce(s.filter_rate, 0.0) AS filter_rate, coalesce(r.rec_count, 0) AS rec_count,
       coalesce(r.avg_rec_score, 0.0) AS avg_rec_score, coalesce(r.rec_ctr, 0.0) AS rec_ctr,
       coalesce(v.review_count, 0) AS review_count, coalesce(v.avg_review_rating, 0.0) AS avg_review_rating,
       coalesce(v.avg_sentiment, 0.0) AS avg_sentiment, coalesce(v.verified_rate, 0.0) AS verified_rate
FROM subs u LEFT JOIN w ON u.user_id = w.user_id LEFT JOIN t ON u.user_id = t.user_id
LEFT JOIN s ON u.user_id = s.user_id LEFT JOIN r ON u.user_id = r.user_id LEFT JOIN v ON u.user_id = v.user_id"""


def _is_float(dtype) -> bool:
    return dtype.simpleString() in ("double", "float")


_AUTO = {
    "watch_sessions": (["watch_duration_minutes", "progress_percentage", "user_rating"], ["device_type", "quality"]),
    "rec_events": (["recommendation_score", "position_in_list"],
                   ["recommendation_type", "device_type", "time_of_day", "algorithm_version"]),
    "search_events": (["results_returned", "clicked_result_position", "search_duration_seconds"],
                      ["device_type", "location_country"]),
    "title_reviews": (["rating", "helpful_votes", "total_votes", "sentiment_score"], ["device_type", "sentiment"]),
}


def _auto_part(table: str) -> str:
    nums, cats = _AUTO[table]
    aggs = [f"count(*) AS count_{table}"]
    types = {f.name: f.dataType for f in RAW_SCHEMAS[table].fields}
    aggs += [f"avg(CAST({_num(c) if _is_float(types[c]) else c} AS DOUBLE)) AS mean_{table}_{c}" for c in nums]
    aggs += [f"count(DISTINCT {c}) AS num_unique_{table}_{c}" for c in cats]
    return f"a_{table} AS (SELECT user_id, {', '.join(aggs)} FROM {table} GROUP BY user_id)"


def _auto_select() -> str:
    cols, joins = [], []
    for table, (nums, cats) in _AUTO.items():
        cols.append(f"coalesce(a_{table}.count_{table}, 0) AS count_{table}")
        cols += [f"a_{table}.mean_{table}_{c}" for c in nums]
        cols += [f"coalesce(a_{table}.num_unique_{table}_{c}, 0) AS num_unique_{table}_{c}" for c in cats]
        joins.append(f"LEFT JOIN a_{table} ON u.user_id = a_{table}.user_id")
    return f"SELECT u.user_id, {', '.join(cols)} FROM (SELECT DISTINCT user_id FROM subscribers) u {' '.join(joins)}"


AUTO_DEPTH1_FEATURES_SQL = "WITH " + ", ".join(_auto_part(t) for t in _AUTO) + " " + _auto_select()

LEGACY_ENGAGEMENT_FEATURES_SQL = f"""
WITH {CLEANED_CTES},
dated AS (SELECT * FROM clean_watch_sessions WHERE watch_date IS NOT NULL),
latest AS (SELECT max(watch_date) AS d FROM dated),
per AS (
  SELECT w.user_id, count(*) AS sessions, sum(w.watch_duration_minutes) AS total_minutes,
         avg(w.watch_duration_minutes) AS mean_minutes, max(w.watch_duration_minutes) AS max_minutes,
         avg(least(w.watch_duration_minutes / (t.duration_minutes + 1e-9), 1.0)) AS avg_completion,
         sum(CASE WHEN w.watch_date >= l.d - 7 THEN w.watch_duration_minutes ELSE 0.0 END) AS recent_minutes
  FROM dated w LEFT JOIN clean_titles t ON w.movie_id = t.movie_id, latest l
  GROUP BY w.user_id),
joined AS (
  SELECT u.user_id, u.monthly_spend, u.subscription_start_date, coalesce(p.sessions, 0) AS sessions,
         coalesce(p.total_minutes, 0.0) AS total_minutes, coalesce(p.mean_minutes, 0.0) AS mean_minutes,
         coalesce(p.max_minutes, 0.0) AS max_minutes, coalesce(p.avg_completion, 0.0) AS avg_completion,
         coalesce(p.recent_minutes, 0.0) AS recent_minutes
  FROM clean_subscribers u LEFT JOIN per p ON u.user_id = p.user_id)
SELECT user_id, sessions, total_minutes, mean_minutes, max_minutes, avg_completion, recent_minutes,
       recent_minutes / (total_minutes / 4.0 + 1e-9) AS decline_ratio,
       total_minutes / (monthly_spend + 1e-9) AS minutes_per_spend,
       CAST(date_diff('day', subscription_start_date, (SELECT d FROM latest)) AS INTEGER) AS tenure_days
FROM joined"""

DENSE_SESSION_INDEX_SQL = """
SELECT row_number() OVER (ORDER BY session_id, logged_at) - 1 AS row_index, session_id, logged_at
FROM watch_sessions"""


def _missing_expr(name: str, dtype) -> str:
    return f"({name} IS NULL OR isnan({name}))" if _is_float(dtype) else f"({name} IS NULL)"


def _missing_part(table: str) -> str:
    parts = []
    for field in RAW_SCHEMAS[table].fields:
        dtype = field.dataType.simpleString()
        missing = f"count(*) FILTER (WHERE {_missing_expr(field.name, field.dataType)})"
        parts.append(
            f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, '{dtype}' AS data_type, "
            f"{missing} AS missing_count, round(100.0 * {missing} / count(*), 2) AS missing_pct FROM {table}"
        )
    return " UNION ALL ".join(parts)


MISSING_VALUE_REPORT_SQL = f"""
WITH m AS ({' UNION ALL '.join(_missing_part(t) for t in CLEANED_TABLES)})
SELECT table_name, column_name, data_type, missing_count, missing_pct,
       CASE WHEN missing_pct > 50 THEN 'Consider dropping'
            WHEN data_type IN ('double', 'int', 'bigint') THEN 'Fill with median'
            WHEN data_type IN ('date', 'timestamp') THEN 'Investigate'
            ELSE 'Fill with mode or Unknown' END AS advice
FROM m WHERE missing_count > 0"""


def _inspection_part(table: str) -> str:
    parts = []
    for pos, field in enumerate(RAW_SCHEMAS[table].fields, 1):
        parts.append(
            f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, CAST({pos} AS INTEGER) AS position, "
            f"'{field.dataType.simpleString()}' AS data_type, count(*) AS row_count, "
            f"count(*) FILTER (WHERE NOT {_missing_expr(field.name, field.dataType)}) AS non_null FROM {table}"
        )
    return " UNION ALL ".join(parts)


RAW_TABLE_INSPECTION_SQL = " UNION ALL ".join(_inspection_part(t) for t in RAW_SCHEMAS)
