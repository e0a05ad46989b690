"""DuckDB statements that state what the page jobs return.

They run over views named like the stored tables and serve as independent
checks of the Spark plans (tests compare both).  Shared CTEs are composed
from the constants below.
"""

# Fetches with their body check; one row per page_id.
CHECKED_FETCHES_CTE = """
fetches AS (
  SELECT DISTINCT ON (page_id) * FROM catalog_pages ORDER BY page_id
),
checked AS (
  SELECT *,
    CASE
      WHEN body IS NULL THEN 'null_body'
      WHEN NOT json_valid(body) THEN 'not_json'
      WHEN json_type(body) <> 'OBJECT' OR json_type(body, '$.games') IS NULL
           OR json_type(body, '$.games') = 'NULL' THEN 'no_games'
      WHEN json_type(body, '$.games') <> 'ARRAY' THEN 'games_not_array'
    END AS reason
  FROM fetches
)"""

SNAPSHOT_CTE = CHECKED_FETCHES_CTE + """,
per_skip AS (
  SELECT skip, count(*) AS n_fetches FROM checked GROUP BY skip
),
good AS (
  SELECT *, row_number() OVER (PARTITION BY skip ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM checked WHERE reason IS NULL
),
snapshot AS (
  SELECT g.skip, g.page_id, g.crawl_id, g.fetched_at, g.body, p.n_fetches
  FROM good g JOIN per_skip p USING (skip) WHERE g.rn = 1
)"""

GAMES_CTE = SNAPSHOT_CTE + """,
elements AS (
  SELECT skip, unnest(json_extract(body, '$.games[*]')) AS g,
         unnest(range(CAST(json_array_length(body, '$.games') AS BIGINT))) AS position
  FROM snapshot
),
games AS (
  SELECT skip, CAST(position AS INTEGER) AS position,
    json_extract_string(g, '$.id') AS game_id,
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
         THEN [json_extract_string(m, '$.id') FOR m IN json_extract(g, '$.mechanics[*]')]
    END AS mechanic_ids
  FROM elements
)"""

DIMENSION_CTE = """
dim AS (
  SELECT mechanic_id, min(name) AS name FROM mechanic_defs GROUP BY mechanic_id
)"""

GAME_MECHANIC_CTE = GAMES_CTE + "," + DIMENSION_CTE + """,
entries AS (
  SELECT name, rank, min_players, max_players, min_playtime, max_playtime, price,
         year_published, average_user_rating, unnest(mechanic_ids) AS mechanic_id
  FROM games
),
gm AS (
  SELECT e.name, e.rank, e.min_players, e.max_players, e.min_playtime, e.max_playtime,
         e.price, e.year_published, e.average_user_rating,
         coalesce(d.name, 'UNKNOWN') AS mechanics
  FROM entries e LEFT JOIN dim d ON e.mechanic_id = d.mechanic_id
)"""

LANDED_PAGE_SNAPSHOT_SQL = "WITH " + SNAPSHOT_CTE + """
SELECT skip, page_id, crawl_id, fetched_at, body, n_fetches FROM snapshot"""

PAGE_BODY_VALIDATION_SQL = "WITH " + CHECKED_FETCHES_CTE + """
SELECT page_id, crawl_id, skip, http_status, fetched_at, reason FROM checked WHERE reason IS NOT NULL"""

PAGE_GAMES_SCAN_SQL = "WITH " + GAMES_CTE + """
SELECT skip, position, name, rank, min_players, max_players, min_playtime, max_playtime,
       price, year_published, average_user_rating, mechanic_ids FROM games"""

MECHANICS_DIMENSION_SQL = "WITH " + DIMENSION_CTE + " SELECT mechanic_id, name FROM dim"

GAME_MECHANIC_TABLE_SQL = "WITH " + GAME_MECHANIC_CTE + " SELECT * FROM gm"

MECHANIC_LOOKUP_SQL = "WITH " + GAMES_CTE + "," + DIMENSION_CTE + """,
ids AS (SELECT unnest(mechanic_ids) AS mechanic_id FROM games)
SELECT i.mechanic_id, coalesce(max(d.name), 'UNKNOWN') AS mechanics, count(*) AS n_refs
FROM ids i LEFT JOIN dim d ON i.mechanic_id = d.mechanic_id
GROUP BY i.mechanic_id"""
