"""DuckDB SQL equivalents of the ``ratings`` jobs."""

from tablewash.plans.fields import RATING_SCALE

SCALE_VALUES = tuple(RATING_SCALE)

RATED_TIME = """
make_timestamp(if(rated_at BETWEEN -62135596800 AND 253402300799, rated_at, NULL) * 1000000)
"""

SCALE_COUNTS = ", ".join(
    f"count(*) FILTER (rating = {value}) AS {name}"
    for value, name in RATING_SCALE.items()
)

IS_COUNTABLE = f"""
coalesce(user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IN {SCALE_VALUES}, false)
"""

RATING_TOTALS = """
SELECT movie_id, count(*) AS n, sum(rating) AS stars
FROM ratings WHERE rating BETWEEN 0.5 AND 5 GROUP BY movie_id
"""

_QUARTILES = """
quantile_cont(rating, 0.25) AS q1, quantile_cont(rating, 0.5) AS median,
quantile_cont(rating, 0.75) AS q3
"""

CONVERT_RATING_TIMES = f"SELECT *, {RATED_TIME} AS rated_time FROM ratings"

DESCRIBE_RATINGS = f"""
SELECT count(*) AS n, avg(rating) AS mean, stddev_samp(rating) AS std, min(rating) AS min,
       {_QUARTILES}, max(rating) AS max
FROM ratings WHERE isfinite(rating)
"""

RATING_HISTOGRAM = """
WITH finite AS (SELECT rating FROM ratings WHERE isfinite(rating)),
span AS (
    SELECT if(min(rating) = max(rating), 0.5, 0) AS margin,
           min(rating) - margin AS lo, max(rating) + margin AS hi
    FROM finite HAVING count(*) > 0
), counts AS (
    SELECT least(floor(10 * (rating - lo) / (hi - lo)), 9) AS bin, count(*) AS n
    FROM finite, span GROUP BY ALL
)
SELECT bin::INT AS bin, lo + (hi - lo) * bin / 10 AS lower_edge,
       lo + (hi - lo) * (bin + 1) / 10 AS upper_edge, coalesce(n, 0) AS n_ratings
FROM span, range(10) bins(bin) LEFT JOIN counts USING (bin)
"""

RATING_GROUP_COUNTS = """
SELECT movie_id, rating, count(user_id) AS n_user_id, count(rated_at) AS n_rated_at
FROM ratings WHERE movie_id IS NOT NULL AND NOT isnan(rating) GROUP BY ALL
"""

PIVOT_FOUND_RATINGS = f"""
WITH pairs AS (FROM ({RATING_GROUP_COUNTS}) WHERE isfinite(rating))
SELECT 'rating_' || if(rating = 0, 0, rating) AS column_name,
       row_number() OVER (ORDER BY rating) AS place,
       (SELECT count(DISTINCT movie_id) FROM pairs) AS n_movies, count(*) AS n_filled,
       sum(n_user_id)::BIGINT AS total, max(n_user_id) AS largest
FROM pairs GROUP BY rating
"""

MOVIE_RATING_SUMMARY = f"""
SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS mean,
       stddev_samp(rating) AS std, {_QUARTILES}
FROM ratings WHERE movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5 GROUP BY movie_id
"""

MONTHLY_RATING_COUNTS = f"""
SELECT *, if(month IS NULL, NULL, sum(n_rows) OVER (ORDER BY month NULLS LAST))::BIGINT
              AS running_rows
FROM (SELECT date_trunc('month', {RATED_TIME})::DATE AS month, {SCALE_COUNTS},
             count(*) FILTER (rating IS NULL OR rating NOT IN {SCALE_VALUES}) AS n_other,
             count(*) AS n_rows
      FROM ratings GROUP BY ALL)
"""

SIMILAR_MOVIES = """
WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS size
    FROM (
        SELECT DISTINCT movie_id, user_id FROM ratings
        WHERE rating BETWEEN 0.5 AND 5 AND movie_id IS NOT NULL AND user_id IS NOT NULL
    )
), scored AS (
    SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS n_shared,
           a.size + b.size - n_shared AS n_either, n_shared / n_either AS similarity
    FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.size, b.size
)
SELECT movie_id, (row_number() OVER best_first)::INT AS place, * EXCLUDE (movie_id)
FROM scored
WINDOW best_first AS (PARTITION BY movie_id ORDER BY similarity DESC, n_shared DESC, similar_id)
QUALIFY place <= 10
"""
