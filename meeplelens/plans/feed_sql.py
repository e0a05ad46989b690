"""DuckDB statements that state what the feed run and the change feed return."""

from meeplelens.plans.history_sql import RUNS_CTE
from meeplelens.plans.records_sql import CLEAN_NAME, RECORD_VALIDATION_SQL, RECORDS_CTE
from meeplelens.plans.reports_sql import PRICE_PARSE

FEED_REFRESH_RUN_SQL = "WITH " + RUNS_CTE + """,
broken AS (SELECT game_id, count(DISTINCT record_id) AS n_failed FROM (""" + RECORD_VALIDATION_SQL + """) GROUP BY game_id),
prices AS (
  SELECT game_id, count(*) AS n_prices, max_by(price_value, valid_from) AS last_price,
    max(valid_from) AS last_price_since, min(price_value) AS lowest_price
  FROM log GROUP BY game_id
)
SELECT r.game_id, count(*) AS n_records, coalesce(any_value(n_failed), 0) AS n_failed, coalesce(any_value(n_prices), 0) AS n_prices,
  any_value(last_price) AS last_price, any_value(last_price_since) AS last_price_since, any_value(lowest_price) AS lowest_price
FROM recs r LEFT JOIN broken b ON r.game_id = b.game_id LEFT JOIN prices p ON r.game_id = p.game_id
GROUP BY r.game_id"""

_COMPARED = ("average_user_rating", "max_players", "max_playtime", "mechanic_ids", "min_players", "min_playtime", "name",
             "num_user_ratings", "price", "price_value", "rank", "year_published")

CATALOG_CHANGE_FEED_SQL = "WITH " + RECORDS_CTE + """,
cleaned AS (
  SELECT game_id, record_id, polled_at, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day,
    """ + CLEAN_NAME.format(n="name") + """ AS name, rank, min_players, max_players, min_playtime, max_playtime, price,
    """ + PRICE_PARSE.format(p="price") + """ AS price_value, nullif(year_published, 0) AS year_published,
    average_user_rating, num_user_ratings, CASE WHEN mechanics IS NOT NULL THEN [m.id FOR m IN mechanics] END AS mechanic_ids
  FROM recs
),
days AS (SELECT DISTINCT game_id, day FROM cleaned),
states AS (
  SELECT d.game_id, d.day, arg_max(c.record_id, (c.polled_at, c.record_id)) AS record_id
  FROM days d JOIN cleaned c ON c.game_id = d.game_id AND c.day <= d.day GROUP BY d.game_id, d.day
),
steps AS (SELECT *, lag(record_id) OVER (PARTITION BY game_id ORDER BY day) AS prev_record_id FROM states)
SELECT s.day, s.game_id, CASE WHEN s.prev_record_id IS NULL THEN 'insert' ELSE 'update' END AS change,
  s.record_id, s.prev_record_id,
  CASE WHEN s.prev_record_id IS NOT NULL THEN list_filter([""" + ", ".join(
    f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in _COMPARED) + """], lambda x: x IS NOT NULL) END AS changed_columns
FROM steps s JOIN cleaned a ON a.record_id = s.record_id LEFT JOIN cleaned b ON b.record_id = s.prev_record_id
WHERE s.prev_record_id IS DISTINCT FROM s.record_id"""
