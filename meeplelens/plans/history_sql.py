"""DuckDB statements that state what the record-history jobs return."""

from meeplelens.plans.reports_sql import PRICE_PARSE

# Full Unicode case folding differs from lower-casing for a few letters; the
# ones that occur in titles (sharp s, final sigma) are folded explicitly.
CASE_FOLD = "replace(replace(replace(lower({s}), 'ß', 'ss'), 'ẞ', 'ss'), 'ς', 'σ')"

RECS = "recs AS (SELECT DISTINCT ON (record_id) * FROM game_records ORDER BY record_id)"

RUNS_CTE = RECS + """,
priced AS (
  SELECT game_id, polled_at, record_id, """ + PRICE_PARSE.format(p="price") + """ AS price_value FROM recs
),
p AS (SELECT * FROM priced WHERE price_value IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN lag(price_value) OVER w IS NULL OR lag(price_value) OVER w <> price_value THEN 1 ELSE 0 END AS start
  FROM p WINDOW w AS (PARTITION BY game_id ORDER BY polled_at, record_id)
),
numbered AS (
  SELECT *, sum(start) OVER (PARTITION BY game_id ORDER BY polled_at, record_id ROWS UNBOUNDED PRECEDING) AS run FROM marked
),
runs AS (
  SELECT game_id, any_value(price_value) AS price_value, min(polled_at) AS valid_from, count(*) AS n_records
  FROM numbered GROUP BY game_id, run
),
log AS (
  SELECT game_id, price_value, valid_from,
         lead(valid_from) OVER (PARTITION BY game_id ORDER BY valid_from) AS valid_to, n_records
  FROM runs
)"""

PRICE_CHANGE_LOG_SQL = "WITH " + RUNS_CTE + " SELECT * FROM log"

PRICE_DROP_ALERTS_SQL = "WITH " + RUNS_CTE + """,
d AS (SELECT *, lag(price_value) OVER (PARTITION BY game_id ORDER BY polled_at, record_id) AS old_price FROM p)
SELECT game_id, polled_at AS alert_at, old_price, price_value AS new_price,
       CASE WHEN old_price <> 0 THEN 100.0 * (old_price - price_value) / old_price END AS drop_pct
FROM d WHERE price_value < old_price"""

RATING_JUMP_ANOMALIES_SQL = "WITH " + RECS + """,
r AS (
  SELECT game_id, record_id, polled_at, average_user_rating AS rating,
         lag(average_user_rating) OVER (PARTITION BY game_id ORDER BY polled_at, record_id) AS prev_rating
  FROM recs WHERE average_user_rating IS NOT NULL
)
SELECT game_id, record_id, polled_at, prev_rating, rating, rating - prev_rating AS delta
FROM r WHERE abs(rating - prev_rating) > 0.5"""

RATING_TREND_PER_GAME_SQL = "WITH " + RECS + """,
r AS (
  SELECT game_id, polled_at, average_user_rating AS y, epoch_us(polled_at) / 1e6 / 86400.0 AS t
  FROM recs WHERE average_user_rating IS NOT NULL AND NOT isnan(average_user_rating)
)
SELECT game_id, regr_slope(y, t) * 30 AS slope_per_30d, count(*) AS n_points,
       min(polled_at) AS first_at, max(polled_at) AS last_at, avg(y) AS mean_rating
FROM r GROUP BY game_id HAVING min(polled_at) < max(polled_at)"""

DAILY_CATALOG_ACTIVITY_SQL = "WITH " + RECS + """
SELECT CAST(polled_at AT TIME ZONE 'UTC' AS DATE) AS day, source, count(*) AS n_records,
       count(DISTINCT game_id) AS n_games, avg(average_user_rating) AS mean_rating,
       count(*) FILTER (WHERE received_at > polled_at + INTERVAL 1 HOUR) AS n_late
FROM recs GROUP BY 1, 2"""

NAME_VARIANTS_SQL = "WITH " + RECS + """,
n AS (
  SELECT game_id, name, regexp_replace(trim(nfc_normalize(name)), '\\s+', ' ', 'g') AS clean
  FROM recs WHERE name IS NOT NULL
),
per_clean AS (SELECT game_id, clean, count(*) AS c FROM n GROUP BY 1, 2),
best AS (SELECT game_id, arg_min(clean, (-c, clean)) AS clean_name FROM per_clean GROUP BY 1)
SELECT game_id, count(DISTINCT name) AS n_raw, count(DISTINCT clean) AS n_clean,
       count(DISTINCT """ + CASE_FOLD.format(s="clean") + """) AS n_folded, any_value(b.clean_name) AS clean_name
FROM n JOIN best b USING (game_id) GROUP BY game_id"""
