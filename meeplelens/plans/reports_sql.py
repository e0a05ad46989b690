"""DuckDB statements that state what the catalog reports return.

They compute counts and means as two aggregates joined back together, a
different shape from the single-pass Spark plans, so they check them
independently.
"""

from meeplelens.plans.pages_sql import GAME_MECHANIC_CTE

PRICE_PARSE = (
    "CASE WHEN regexp_full_match(trim({p}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "AND isfinite(TRY_CAST(trim({p}) AS DOUBLE)) THEN TRY_CAST(trim({p}) AS DOUBLE) END"
)

TOP_GAMES_SQL = "WITH " + GAME_MECHANIC_CTE + """
SELECT name, rank, min_players, max_players, min_playtime, max_playtime, price,
       list_sort(list(mechanics)) AS mechanics
FROM gm
GROUP BY name, rank, min_players, max_players, min_playtime, max_playtime, price
ORDER BY rank NULLS FIRST, name NULLS FIRST, min_players NULLS FIRST, max_players NULLS FIRST,
         min_playtime NULLS FIRST, max_playtime NULLS FIRST, price NULLS FIRST
LIMIT 10"""

TRIPLES_CTE = GAME_MECHANIC_CTE + """,
triples AS (
  SELECT DISTINCT average_user_rating, price, (min_playtime + max_playtime) / 2.0 AS average_playtime FROM gm
),
parsed AS (
  SELECT *, """ + PRICE_PARSE.format(p="price") + """ AS price_value FROM triples
)"""

RATING_CORRELATIONS_SQL = "WITH " + TRIPLES_CTE + """,
pp AS (SELECT average_user_rating x, price_value y FROM parsed WHERE average_user_rating IS NOT NULL AND price_value IS NOT NULL),
pt AS (SELECT average_user_rating x, average_playtime y FROM parsed WHERE average_user_rating IS NOT NULL AND average_playtime IS NOT NULL)
SELECT
  (SELECT CASE WHEN count(*) >= 2 AND min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END FROM pp) AS price_corr,
  (SELECT CASE WHEN count(*) >= 2 AND min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END FROM pt) AS playtime_corr"""

MINMAX_NORMALIZED_SERIES_SQL = "WITH " + TRIPLES_CTE + """,
b AS (
  SELECT min(average_user_rating) r0, max(average_user_rating) r1, min(price_value) p0, max(price_value) p1,
         min(average_playtime) t0, max(average_playtime) t1 FROM parsed
)
SELECT average_user_rating, price, average_playtime,
  CASE WHEN r1 > r0 THEN (average_user_rating - r0) / (r1 - r0) END AS rating_norm,
  CASE WHEN p1 > p0 THEN (price_value - p0) / (p1 - p0) END AS price_norm,
  CASE WHEN t1 > t0 THEN (average_playtime - t0) / (t1 - t0) END AS playtime_norm
FROM parsed, b"""

PLAYER_MODE_COUNTS_SQL = "WITH " + GAME_MECHANIC_CTE + """,
t AS (SELECT DISTINCT name, rank, min_players, max_players FROM gm)
SELECT CAST(count(*) FILTER (WHERE min_players > 1) AS BIGINT) AS multiplayer_count,
       CAST(count(*) FILTER (WHERE min_players = 1) AS BIGINT) AS solo_count
FROM t"""

MECHANIC_POPULARITY_SQL = "WITH " + GAME_MECHANIC_CTE + """
SELECT mechanics, count(*) AS count FROM gm GROUP BY mechanics ORDER BY count DESC, mechanics"""

MECHANIC_RATINGS_SQL = "WITH " + GAME_MECHANIC_CTE + """,
counts AS (SELECT mechanics, count(*) AS count FROM gm GROUP BY mechanics),
means AS (SELECT mechanics, avg(average_user_rating) AS average_rating FROM gm
          WHERE mechanics <> 'UNKNOWN' GROUP BY mechanics)
SELECT m.mechanics, c.count, m.average_rating
FROM means m JOIN counts c USING (mechanics)
WHERE c.count >= 3
ORDER BY m.average_rating DESC NULLS LAST, m.mechanics"""

YEAR_RATINGS_SQL = "WITH " + GAME_MECHANIC_CTE + """,
names AS (SELECT DISTINCT year_published, name FROM gm),
counts AS (SELECT year_published, count(*) AS count FROM names GROUP BY year_published),
means AS (SELECT year_published, avg(average_user_rating) AS average_rating FROM gm GROUP BY year_published)
SELECT m.year_published, CAST(c.count AS BIGINT) AS count, m.average_rating
FROM means m JOIN counts c ON m.year_published = c.year_published
WHERE c.count >= 3
ORDER BY m.average_rating DESC NULLS LAST, m.year_published"""

CATALOG_REPORT_RUN_SQL = "WITH " + GAME_MECHANIC_CTE + " SELECT * FROM gm"
