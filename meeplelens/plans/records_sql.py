"""DuckDB statements that state what the record-feed and catalog jobs return."""

from meeplelens.plans.pages_sql import DIMENSION_CTE
from meeplelens.plans.reports_sql import PRICE_PARSE

CLEAN_NAME = "regexp_replace(trim(nfc_normalize({n})), '\\s+', ' ', 'g')"

RECORDS_CTE = """
recs AS (SELECT DISTINCT ON (record_id) * FROM game_records ORDER BY record_id)"""

CATALOG_CTE = RECORDS_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY polled_at DESC, record_id DESC) AS rn,
         count(*) OVER (PARTITION BY game_id) AS n_records
  FROM recs
),
catalog AS (
  SELECT game_id, record_id, polled_at, """ + CLEAN_NAME.format(n="name") + """ AS name,
    rank, min_players, max_players, min_playtime, max_playtime, price,
    """ + PRICE_PARSE.format(p="price") + """ AS price_value,
    nullif(year_published, 0) AS year_published, average_user_rating, num_user_ratings,
    CASE WHEN mechanics IS NOT NULL THEN [m.id FOR m IN mechanics] END AS mechanic_ids,
    n_records
  FROM ranked WHERE rn = 1
)"""

RGM_CTE = CATALOG_CTE + "," + DIMENSION_CTE + """,
entries AS (
  SELECT game_id, name, year_published, average_user_rating, rank,
         unnest(mechanic_ids) AS mechanic_id,
         unnest(range(CAST(len(mechanic_ids) AS BIGINT))) AS position
  FROM catalog
),
rgm AS (
  SELECT e.game_id, CAST(e.position AS INTEGER) AS position, e.mechanic_id,
         coalesce(d.name, 'UNKNOWN') AS mechanics, e.name, e.year_published, e.average_user_rating, e.rank
  FROM entries e LEFT JOIN dim d ON e.mechanic_id = d.mechanic_id
),
members AS (SELECT DISTINCT game_id, mechanics FROM rgm WHERE mechanics <> 'UNKNOWN')"""

RECORD_FEED_LANDING_SQL = "WITH " + RECORDS_CTE + """
SELECT *, CAST(polled_at AT TIME ZONE 'UTC' AS DATE) AS day FROM recs"""

RECORD_VALIDATION_SQL = "WITH " + RECORDS_CTE + """,
rules AS (
  SELECT record_id, game_id, unnest([
    CASE WHEN min_players > max_players THEN 'players_order' END,
    CASE WHEN min_playtime > max_playtime THEN 'playtime_order' END,
    CASE WHEN isnan(average_user_rating) OR average_user_rating < 0 OR average_user_rating > 5 THEN 'rating_range' END,
    CASE WHEN price IS NOT NULL AND (""" + PRICE_PARSE.format(p="price") + """) IS NULL THEN 'price_unparsable' END,
    CASE WHEN rank < 1 THEN 'rank_range' END,
    CASE WHEN name IS NULL OR trim(name) = '' THEN 'missing_name' END,
    CASE WHEN received_at < polled_at THEN 'received_before_poll' END
  ]) AS rule FROM recs
)
SELECT record_id, game_id, rule FROM rules WHERE rule IS NOT NULL"""

CURRENT_GAME_CATALOG_SQL = "WITH " + CATALOG_CTE + " SELECT * FROM catalog"

RECORD_GAME_MECHANIC_TABLE_SQL = "WITH " + RGM_CTE + " SELECT * FROM rgm"

UNRESOLVED_MECHANIC_IDS_SQL = "WITH " + RGM_CTE + """
SELECT mechanic_id, count(DISTINCT game_id) AS n_games, count(*) AS n_entries, min(rank) AS best_rank
FROM rgm WHERE mechanics = 'UNKNOWN' GROUP BY mechanic_id"""
