"""DuckDB statements that state what the streaming jobs return once all input is processed."""

from meeplelens.plans.pages_sql import CHECKED_FETCHES_CTE, DIMENSION_CTE

STREAMING_PAGE_INGEST_SQL = "WITH " + CHECKED_FETCHES_CTE + "," + DIMENSION_CTE + """,
els AS (
  SELECT page_id, crawl_id, skip, unnest(json_extract(body, '$.games[*]')) AS g,
         unnest(range(CAST(json_array_length(body, '$.games') AS BIGINT))) AS position
  FROM checked WHERE reason IS NULL
),
games AS (
  SELECT page_id, crawl_id, skip, CAST(position AS INTEGER) AS position,
    json_extract_string(g, '$.name') AS name,
    CAST(json_extract(g, '$.rank') AS BIGINT) AS rank,
    CAST(json_extract(g, '$.min_players') AS BIGINT) AS min_players,
    CAST(json_extract(g, '$.max_players') AS BIGINT) AS max_players,
    CAST(json_extract(g, '$.min_playtime') AS BIGINT) AS min_playtime,
    CAST(json_extract(g, '$.max_playtime') AS BIGINT) AS max_playtime,
    json_extract_string(g, '$.price') AS price,
    CAST(json_extract(g, '$.year_published') AS BIGINT) AS year_published,
    CAST(json_extract(g, '$.average_user_rating') AS DOUBLE) AS average_user_rating,
    CASE WHEN json_type(g, '$.mechanics') = 'ARRAY'
         THEN [json_extract_string(m, '$.id') FOR m IN json_extract(g, '$.mechanics[*]')] END AS ids
  FROM els
),
entries AS (
  SELECT * EXCLUDE (ids), unnest(ids) AS mechanic_id, unnest(range(CAST(len(ids) AS BIGINT))) AS entry
  FROM games
)
SELECT e.page_id, e.crawl_id, e.skip, e.position, CAST(e.entry AS INTEGER) AS entry, e.name, e.rank,
       e.min_players, e.max_players, e.min_playtime, e.max_playtime, e.price, e.year_published,
       e.average_user_rating, coalesce(d.name, 'UNKNOWN') AS mechanics
FROM entries e LEFT JOIN dim d ON e.mechanic_id = d.mechanic_id"""

WATCH_HOURLY_STREAM_SQL = """
WITH recs AS (SELECT DISTINCT ON (record_id) * FROM game_records WHERE source = 'watch' ORDER BY record_id),
h AS (SELECT *, date_trunc('hour', polled_at AT TIME ZONE 'UTC') AS window_start FROM recs)
SELECT game_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS n_polls,
       arg_max(price, (polled_at, record_id)) AS last_price, max(average_user_rating) AS max_rating,
       max(num_user_ratings) AS max_num_ratings
FROM h GROUP BY game_id, window_start"""
