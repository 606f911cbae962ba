"""Reference SQL (DuckDB dialect) for shared audiences, regions and outside ratings."""

from bingewise.plans.cleaning_sql import CLEANED_CTES, _iso
from bingewise.plans.content_sql import CONTENT_CTES, ORIGIN
from bingewise.plans.features_sql import SNAPSHOT

TITLES_WATCHED_TOGETHER_SQL = f"""
WITH {CLEANED_CTES},
seen AS (SELECT DISTINCT user_id, movie_id FROM clean_watch_sessions),
n AS (SELECT movie_id, count(*) AS viewers FROM seen GROUP BY 1),
pairs AS (SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS shared_viewers
          FROM seen a JOIN seen b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL),
scored AS (SELECT p.*, shared_viewers / (x.viewers + y.viewers - shared_viewers) AS similarity
           FROM pairs p JOIN n x ON x.movie_id = p.movie_id JOIN n y ON y.movie_id = p.other_movie_id)
SELECT movie_id, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, other_movie_id) AS INTEGER) AS position,
       other_movie_id, shared_viewers, similarity
FROM scored QUALIFY position <= 10"""

REGIONAL_TRENDS_SQL = f"""
WITH {CLEANED_CTES},
s AS (SELECT u.country, CAST(date_trunc('month', w.watch_date) AS DATE) AS month, w.user_id, w.movie_id, t.genre_primary,
             w.watch_duration_minutes
      FROM clean_watch_sessions w JOIN clean_subscribers u USING (user_id) JOIN clean_titles t USING (movie_id)
      WHERE w.watch_date IS NOT NULL),
top_title AS (SELECT country, month, movie_id FROM s GROUP BY 1, 2, 3
              QUALIFY row_number() OVER (PARTITION BY country, month ORDER BY count(*) DESC, movie_id) = 1),
top_genre AS (SELECT country, month, genre_primary FROM s GROUP BY 1, 2, 3
              QUALIFY row_number() OVER (PARTITION BY country, month ORDER BY count(*) DESC, genre_primary) = 1)
SELECT s.country, s.month, count(DISTINCT user_id) AS active_users, count(*) AS sessions,
       count(*) / count(DISTINCT user_id) AS sessions_per_user, avg(watch_duration_minutes) AS avg_minutes,
       any_value(t.movie_id) AS top_movie_id, any_value(g.genre_primary) AS top_genre
FROM s JOIN top_title t ON t.country = s.country AND t.month = s.month
JOIN top_genre g ON g.country = s.country AND g.month = s.month
GROUP BY s.country, s.month"""

QUALITY_ELASTICITY_SQL = f"""
WITH {CONTENT_CTES},
ltv AS (SELECT user_id, monthly_spend * ({SNAPSHOT} - subscription_start_date) / 30.0 AS lifetime_value FROM clean_subscribers),
cohort AS (
  SELECT user_id FROM ltv WHERE lifetime_value >= (SELECT quantile_cont(lifetime_value, 0.8) FROM ltv)
  AND user_id IN (SELECT user_id FROM watch_first WHERE {_iso('watch_date')} BETWEEN {SNAPSHOT} - 60 AND {SNAPSHOT}))
SELECT CASE WHEN user_id IN (SELECT user_id FROM cohort) THEN 'top value' ELSE 'others' END AS audience, {ORIGIN} AS origin,
       count(*) AS sessions, count(DISTINCT user_id) AS users,
       CASE WHEN min(imdb_rating) < max(imdb_rating) THEN regr_slope(progress_percentage, imdb_rating) END AS slope,
       CASE WHEN min(imdb_rating) < max(imdb_rating) AND min(progress_percentage) < max(progress_percentage)
            THEN corr(imdb_rating, progress_percentage) END AS correlation
FROM session_facts GROUP BY 1, 2"""

EXTERNAL_RATING_COMPARISON_SQL = f"""
WITH {CLEANED_CTES},
reviewed AS (SELECT movie_id, count(*) AS reviews, avg(rating) AS review_rating FROM clean_title_reviews
             WHERE rating IS NOT NULL GROUP BY 1),
viewers AS (SELECT movie_id, count(DISTINCT user_id) AS viewers FROM clean_watch_sessions GROUP BY 1)
SELECT t.movie_id, t.title, e.ext_rating AS external_rating, r.reviews, r.review_rating, coalesce(v.viewers, 0) AS viewers,
       rank() OVER (ORDER BY e.ext_rating DESC) AS external_place, rank() OVER (ORDER BY r.review_rating DESC) AS review_place,
       rank() OVER (ORDER BY e.ext_rating DESC) - rank() OVER (ORDER BY r.review_rating DESC) AS place_gain
FROM clean_titles t JOIN ext_latest e ON e.title = t.title JOIN reviewed r ON r.movie_id = t.movie_id
LEFT JOIN viewers v ON v.movie_id = t.movie_id"""
