"""DuckDB statements that state what the current-catalog analytics return."""

from meeplelens.plans.records_sql import CATALOG_CTE, RGM_CTE

RATED = "CASE WHEN isfinite(average_user_rating) THEN average_user_rating END"
MODE = ("CASE WHEN min_players = 1 THEN 'solo' WHEN min_players > 1 THEN 'multiplayer' "
        "ELSE 'other' END")

RATING_BY_PLAYER_MODE_SQL = "WITH " + CATALOG_CTE + f"""
SELECT {MODE} AS player_mode, count(*) AS n_games, avg({RATED}) AS mean_rating,
       count({RATED}) AS n_rated
FROM catalog GROUP BY 1"""

PLAYER_COUNT_MATRIX_SQL = "WITH " + CATALOG_CTE + """
SELECT min_players, max_players, count(*) AS n_games,
       coalesce(min_players > max_players, false) AS inverted
FROM catalog GROUP BY min_players, max_players"""

SOLO_SHARE_BY_YEAR_SQL = "WITH " + CATALOG_CTE + """
SELECT year_published, count(*) AS n_games,
       CAST(count(*) FILTER (WHERE min_players = 1) AS BIGINT) AS n_solo,
       CAST(count(*) FILTER (WHERE min_players > 1) AS BIGINT) AS n_multi,
       count(*) FILTER (WHERE min_players = 1) / count(*) AS solo_share
FROM catalog WHERE year_published IS NOT NULL AND min_players IS NOT NULL
GROUP BY year_published"""

PLAYTIME_BAND_RATINGS_SQL = "WITH " + CATALOG_CTE + f""",
m AS (SELECT *, (min_playtime + max_playtime) / 2.0 AS mid FROM catalog)
SELECT CASE WHEN mid IS NULL THEN 'unknown' WHEN mid < 30 THEN 'under_30' WHEN mid < 60 THEN '30_to_59'
            WHEN mid < 120 THEN '60_to_119' ELSE '120_plus' END AS band,
       count(*) AS n_games, avg({RATED}) AS mean_rating, avg(mid) AS mean_midpoint
FROM m GROUP BY 1"""

PRICE_BAND_RATINGS_SQL = "WITH " + CATALOG_CTE + f"""
SELECT CAST(10 * floor(price_value / 10) AS DOUBLE) AS band_start, count(*) AS n_games,
       avg({RATED}) AS mean_rating, avg(price_value) AS mean_price
FROM catalog GROUP BY 1"""

RATING_HISTOGRAM_SQL = "WITH " + CATALOG_CTE + """
SELECT CAST(least(floor(average_user_rating * 4) / 4, 4.75) AS DOUBLE) AS bucket_start, count(*) AS n_games
FROM catalog
WHERE average_user_rating IS NOT NULL AND NOT isnan(average_user_rating)
  AND average_user_rating BETWEEN 0 AND 5
GROUP BY 1"""

RATING_QUANTILES_SQL = "WITH " + CATALOG_CTE + f""",
v AS (SELECT {RATED} AS r FROM catalog WHERE {RATED} IS NOT NULL),
n AS (SELECT count(*) AS n FROM v),
o AS (SELECT r, row_number() OVER (ORDER BY r) AS pos FROM v),
ps AS (SELECT unnest([0.1, 0.25, 0.5, 0.75, 0.9]) AS p)
SELECT CAST(ps.p AS DOUBLE) AS p, o.r AS value, n.n
FROM ps, n, o
WHERE n.n > 0 AND o.pos = CAST(ceil(CAST(ps.p AS DECIMAL(12, 6)) * n.n) AS BIGINT)"""

CATALOG_RATING_CUBE_SQL = "WITH " + CATALOG_CTE + f""",
c AS (SELECT *, {MODE} AS player_mode FROM catalog)
SELECT year_published, player_mode, grouping(year_published) = 1 AS all_years,
       grouping(player_mode) = 1 AS all_modes, count(*) AS n_games, avg({RATED}) AS mean_rating
FROM c GROUP BY CUBE (year_published, player_mode)"""

YEAR_RATINGS_BY_GAME_SQL = "WITH " + CATALOG_CTE + f"""
SELECT year_published, count(*) AS n_games, count(DISTINCT name) AS n_names,
       avg({RATED}) AS mean_rating, count({RATED}) AS n_rated
FROM catalog WHERE year_published IS NOT NULL
GROUP BY year_published HAVING count(*) >= 3"""

MECHANIC_COOCCURRENCE_SQL = "WITH " + RGM_CTE + """
SELECT a.mechanics AS mechanic_a, b.mechanics AS mechanic_b, count(*) AS n_games
FROM members a JOIN members b ON a.game_id = b.game_id AND a.mechanics < b.mechanics
GROUP BY 1, 2"""

SETS_CTE = RGM_CTE + """,
singles AS (SELECT mechanics, count(*) AS n FROM members GROUP BY mechanics),
nsets AS (SELECT count(DISTINCT game_id) AS total_sets FROM members),
pairs AS (
  SELECT a.mechanics AS mechanic_a, b.mechanics AS mechanic_b, count(*) AS n_games
  FROM members a JOIN members b ON a.game_id = b.game_id AND a.mechanics < b.mechanics
  GROUP BY 1, 2
)"""

MECHANIC_PAIR_LIFT_SQL = "WITH " + SETS_CTE + """
SELECT p.mechanic_a, p.mechanic_b, p.n_games, p.n_games / total_sets AS support,
       p.n_games / sa.n AS conf_a_b, p.n_games / sb.n AS conf_b_a,
       p.n_games * total_sets / (sa.n * sb.n) AS lift
FROM pairs p JOIN singles sa ON sa.mechanics = p.mechanic_a
             JOIN singles sb ON sb.mechanics = p.mechanic_b, nsets
WHERE p.n_games >= 20"""

MECHANIC_RATING_UPLIFT_SQL = "WITH " + RGM_CTE + f""",
rated AS (SELECT game_id, {RATED} AS r FROM catalog WHERE {RATED} IS NOT NULL),
names AS (SELECT DISTINCT m.mechanics FROM members m JOIN rated USING (game_id)),
flags AS (
  SELECT n.mechanics, r.r, EXISTS (SELECT 1 FROM members x WHERE x.game_id = r.game_id AND x.mechanics = n.mechanics) AS has
  FROM names n, rated r
)
SELECT mechanics, count(*) FILTER (WHERE has) AS n_with, avg(r) FILTER (WHERE has) AS mean_with,
       count(*) FILTER (WHERE NOT has) AS n_without, avg(r) FILTER (WHERE NOT has) AS mean_without,
       avg(r) FILTER (WHERE has) - avg(r) FILTER (WHERE NOT has) AS uplift
FROM flags GROUP BY mechanics"""

TREND_CTE = RGM_CTE + """,
dated AS (SELECT game_id, year_published FROM catalog WHERE year_published IS NOT NULL),
yg AS (SELECT year_published, count(*) AS year_games FROM dated GROUP BY 1),
trend AS (
  SELECT d.year_published, m.mechanics, count(*) AS n_games, yg.year_games,
         count(*) / yg.year_games AS share
  FROM members m JOIN dated d USING (game_id) JOIN yg USING (year_published)
  GROUP BY d.year_published, m.mechanics, yg.year_games
)"""

MECHANIC_YEAR_TREND_SQL = "WITH " + TREND_CTE + " SELECT * FROM trend"

TOP_MECHANICS_PER_YEAR_SQL = "WITH " + TREND_CTE + """,
r AS (SELECT *, dense_rank() OVER (PARTITION BY year_published ORDER BY n_games DESC) AS place FROM trend)
SELECT year_published, mechanics, n_games, CAST(place AS INTEGER) AS place FROM r WHERE place <= 3"""

TOP_GAMES_PER_MECHANIC_SQL = "WITH " + RGM_CTE + """,
r AS (
  SELECT m.mechanics, c.game_id, c.name, c.rank,
         row_number() OVER (PARTITION BY m.mechanics ORDER BY c.rank, c.game_id) AS place
  FROM members m JOIN catalog c USING (game_id) WHERE c.rank IS NOT NULL
)
SELECT mechanics, CAST(place AS INTEGER) AS place, game_id, name, rank FROM r WHERE place <= 3"""

MECHANIC_RATINGS_BY_GAME_SQL = "WITH " + RGM_CTE + """,
k AS (SELECT * FROM rgm WHERE mechanics <> 'UNKNOWN'),
g AS (SELECT mechanics, game_id, any_value(average_user_rating) AS r FROM k GROUP BY 1, 2)
SELECT g.mechanics, count(*) AS n_games, avg(g.r) AS game_mean,
       (SELECT avg(average_user_rating) FROM k WHERE k.mechanics = g.mechanics) AS row_mean
FROM g GROUP BY g.mechanics HAVING count(*) >= 3"""

GROUPED_RATING_CORRELATIONS_SQL = "WITH " + RGM_CTE + f""",
v AS (
  SELECT m.mechanics, {RATED} AS r,
         CASE WHEN isfinite(c.price_value) THEN c.price_value END AS p,
         (c.min_playtime + c.max_playtime) / 2.0 AS t
  FROM members m JOIN catalog c USING (game_id)
)
SELECT mechanics,
  CASE WHEN count(*) FILTER (WHERE r IS NOT NULL AND p IS NOT NULL) >= 2
        AND min(r) FILTER (WHERE p IS NOT NULL) < max(r) FILTER (WHERE p IS NOT NULL)
        AND min(p) FILTER (WHERE r IS NOT NULL) < max(p) FILTER (WHERE r IS NOT NULL)
       THEN corr(p, r) END AS price_corr,
  count(*) FILTER (WHERE r IS NOT NULL AND p IS NOT NULL) AS n_price,
  CASE WHEN count(*) FILTER (WHERE r IS NOT NULL AND t IS NOT NULL) >= 2
        AND min(r) FILTER (WHERE t IS NOT NULL) < max(r) FILTER (WHERE t IS NOT NULL)
        AND min(t) FILTER (WHERE r IS NOT NULL) < max(t) FILTER (WHERE r IS NOT NULL)
       THEN corr(t, r) END AS playtime_corr,
  count(*) FILTER (WHERE r IS NOT NULL AND t IS NOT NULL) AS n_playtime
FROM v GROUP BY mechanics"""

MECHANIC_COUNT_DISTRIBUTION_SQL = "WITH " + RGM_CTE + f""",
k AS (SELECT game_id, count(*) AS k FROM members GROUP BY game_id)
SELECT CAST(coalesce(k.k, 0) AS INTEGER) AS k, count(*) AS n_games, avg({RATED}) AS mean_rating
FROM catalog LEFT JOIN k USING (game_id) GROUP BY 1"""

FREQUENT_SETS_CTE = SETS_CTE + """,
triples AS (
  SELECT a.mechanics AS x, b.mechanics AS y, c.mechanics AS z, count(*) AS n_games
  FROM members a JOIN members b ON a.game_id = b.game_id AND a.mechanics < b.mechanics
                 JOIN members c ON b.game_id = c.game_id AND b.mechanics < c.mechanics
  GROUP BY 1, 2, 3
),
freq AS (
  SELECT [mechanics] AS items, 1 AS size, n AS n_games FROM singles
  UNION ALL SELECT [mechanic_a, mechanic_b], 2, n_games FROM pairs
  UNION ALL SELECT [x, y, z], 3, n_games FROM triples
),
frequent AS (
  SELECT items, CAST(size AS INTEGER) AS size, n_games, n_games / total_sets AS support
  FROM freq, nsets WHERE n_games >= 0.01 * total_sets
)"""

FREQUENT_MECHANIC_SETS_SQL = "WITH " + FREQUENT_SETS_CTE + " SELECT * FROM frequent"

MECHANIC_ASSOCIATION_RULES_SQL = "WITH " + FREQUENT_SETS_CTE + """,
rules AS (
  SELECT f.items, f.n_games, unnest(f.items) AS consequent FROM frequent f WHERE f.size >= 2
)
SELECT list_filter(r.items, lambda e: e <> r.consequent) AS antecedent, r.consequent, r.n_games,
       r.n_games / x.n_games AS confidence, (r.n_games / x.n_games) / y.support AS lift
FROM rules r
JOIN frequent x ON x.items = list_filter(r.items, lambda e: e <> r.consequent)
JOIN frequent y ON y.items = [r.consequent]
WHERE r.n_games / x.n_games >= 0.5"""

_FEATURES = ["average_user_rating", "max_players", "midpoint", "min_players", "num_user_ratings", "price_value", "rank"]


def _pair_sql(x: str, y: str) -> str:
    both = f"{x} IS NOT NULL AND {y} IS NOT NULL"
    return (
        f"SELECT '{x}' AS x, '{y}' AS y, CASE WHEN count(*) FILTER (WHERE {both}) >= 2 "
        f"AND min({x}) FILTER (WHERE {both}) < max({x}) FILTER (WHERE {both}) "
        f"AND min({y}) FILTER (WHERE {both}) < max({y}) FILTER (WHERE {both}) "
        f"THEN corr({y}, {x}) END AS r, count(*) FILTER (WHERE {both}) AS n FROM v"
    )


FEATURE_CORRELATION_MATRIX_SQL = "WITH " + CATALOG_CTE + f""",
v AS (
  SELECT {RATED} AS average_user_rating,
         CAST(max_players AS DOUBLE) AS max_players,
         (min_playtime + max_playtime) / 2.0 AS midpoint,
         CAST(min_players AS DOUBLE) AS min_players,
         CAST(num_user_ratings AS DOUBLE) AS num_user_ratings,
         CASE WHEN isfinite(price_value) THEN price_value END AS price_value,
         CAST(rank AS DOUBLE) AS rank
  FROM catalog
)
""" + "\nUNION ALL\n".join(_pair_sql(a, b) for i, a in enumerate(_FEATURES) for b in _FEATURES[i + 1:])

RANK_RATING_SPEARMAN_SQL = "WITH " + CATALOG_CTE + f""",
p AS (SELECT rank AS x, {RATED} AS y FROM catalog WHERE rank IS NOT NULL AND {RATED} IS NOT NULL),
r AS (
  SELECT rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
         rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry
  FROM p
)
SELECT CASE WHEN count(*) >= 2 AND min(rx) < max(rx) AND min(ry) < max(ry) THEN corr(ry, rx) END AS rho,
       count(*) AS n
FROM r"""

DUPLICATE_TITLES_SQL = "WITH " + CATALOG_CTE + """,
t AS (
  SELECT game_id, replace(replace(replace(lower(name), 'ß', 'ss'), 'ẞ', 'ss'), 'ς', 'σ') AS title
  FROM catalog WHERE name IS NOT NULL
)
SELECT title, count(DISTINCT game_id) AS n_games, list_sort(list(DISTINCT game_id)) AS game_ids
FROM t GROUP BY title HAVING count(DISTINCT game_id) >= 2"""

MECHANIC_PRICE_PREMIUM_SQL = "WITH " + RGM_CTE + """,
priced AS (SELECT game_id, price_value AS p FROM catalog WHERE isfinite(price_value)),
names AS (SELECT DISTINCT m.mechanics FROM members m JOIN priced USING (game_id)),
flags AS (
  SELECT n.mechanics, r.p, EXISTS (SELECT 1 FROM members x WHERE x.game_id = r.game_id AND x.mechanics = n.mechanics) AS has
  FROM names n, priced r
)
SELECT mechanics, count(*) FILTER (WHERE has) AS n_with, avg(p) FILTER (WHERE has) AS mean_price_with,
       count(*) FILTER (WHERE NOT has) AS n_without, avg(p) FILTER (WHERE NOT has) AS mean_price_without,
       avg(p) FILTER (WHERE has) - avg(p) FILTER (WHERE NOT has) AS premium
FROM flags GROUP BY mechanics"""
