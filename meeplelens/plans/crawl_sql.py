"""DuckDB statements that state what the crawl jobs return."""

from meeplelens.plans.pages_sql import CHECKED_FETCHES_CTE, GAMES_CTE
from meeplelens.plans.records_sql import CATALOG_CTE
from meeplelens.plans.reports_sql import PRICE_PARSE

CRAWL_HEALTH_SQL = "WITH " + CHECKED_FETCHES_CTE + """,
c AS (
  SELECT *, CASE WHEN reason IS NULL THEN json_array_length(body, '$.games') END AS n_games
  FROM checked
),
per_skip AS (
  SELECT crawl_id, skip, count(*) AS fetches, count(*) FILTER (WHERE reason IS NULL) AS good
  FROM c GROUP BY 1, 2
),
newest AS (
  SELECT crawl_id, n_games,
         row_number() OVER (PARTITION BY crawl_id, skip ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM c WHERE reason IS NULL
)
SELECT crawl_id,
  count(*) AS n_fetches,
  count(DISTINCT skip) AS n_skips,
  (SELECT count(*) FROM per_skip p WHERE p.crawl_id = c.crawl_id AND p.good > 0) AS n_good_skips,
  count(*) FILTER (WHERE reason IS NOT NULL) AS n_malformed,
  count(*) FILTER (WHERE http_status < 200 OR http_status > 299) AS n_status_error,
  (SELECT count(*) FROM per_skip p WHERE p.crawl_id = c.crawl_id AND p.fetches > 1) AS n_retried_skips,
  count(*) FILTER (WHERE landed_at > fetched_at + INTERVAL 1 HOUR) AS n_late,
  min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch,
  CAST(coalesce((SELECT sum(n_games) FROM newest n WHERE n.crawl_id = c.crawl_id AND n.rn = 1), 0) AS BIGINT) AS n_games
FROM c GROUP BY crawl_id"""

FAILED_PAGE_REFETCH_PLAN_SQL = "WITH " + CHECKED_FETCHES_CTE + """,
pairs AS (
  SELECT crawl_id, skip, count(*) AS attempts, count(*) FILTER (WHERE reason IS NULL) AS good,
         arg_max(url, (fetched_at, page_id)) AS url, arg_max(http_status, (fetched_at, page_id)) AS last_status,
         max(fetched_at) AS last_fetched_at
  FROM checked GROUP BY 1, 2
)
SELECT crawl_id, skip, url, attempts, last_status, last_fetched_at FROM pairs WHERE good = 0"""

CRAWL_RANKS_CTE = CHECKED_FETCHES_CTE + """,
newest AS (
  SELECT *, row_number() OVER (PARTITION BY crawl_id, skip ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM checked WHERE reason IS NULL
),
els AS (SELECT crawl_id, unnest(json_extract(body, '$.games[*]')) AS g FROM newest WHERE rn = 1),
ranks AS (
  SELECT crawl_id, json_extract_string(g, '$.id') AS game_id, min(CAST(json_extract(g, '$.rank') AS BIGINT)) AS rank
  FROM els WHERE json_extract_string(g, '$.id') IS NOT NULL GROUP BY 1, 2
)"""

CRAWL_RANK_HISTORY_SQL = "WITH " + CRAWL_RANKS_CTE + """
SELECT crawl_id, game_id, rank,
  lag(crawl_id) OVER w AS prev_crawl_id, lag(rank) OVER w AS prev_rank, lag(rank) OVER w - rank AS rank_change
FROM ranks WINDOW w AS (PARTITION BY game_id ORDER BY crawl_id)"""

CRAWL_ENTRIES_EXITS_SQL = "WITH " + CRAWL_RANKS_CTE + """,
crawls AS (SELECT crawl_id, lag(crawl_id) OVER (ORDER BY crawl_id) AS prev FROM (SELECT DISTINCT crawl_id FROM ranks)),
entered AS (
  SELECT r.crawl_id, r.game_id, 'entered' AS change FROM ranks r JOIN crawls c USING (crawl_id)
  WHERE c.prev IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ranks p WHERE p.crawl_id = c.prev AND p.game_id = r.game_id)
),
gone AS (
  SELECT c.crawl_id, p.game_id, 'left' AS change FROM crawls c JOIN ranks p ON p.crawl_id = c.prev
  WHERE NOT EXISTS (SELECT 1 FROM ranks r WHERE r.crawl_id = c.crawl_id AND r.game_id = p.game_id)
)
SELECT * FROM entered UNION ALL SELECT * FROM gone"""

LISTINGS_CTE = CHECKED_FETCHES_CTE + """,
newest AS (
  SELECT *, row_number() OVER (PARTITION BY crawl_id, skip ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM checked WHERE reason IS NULL
),
els AS (
  SELECT crawl_id, skip, fetched_at, unnest(json_extract(body, '$.games[*]')) AS g,
         unnest(range(CAST(json_array_length(body, '$.games') AS BIGINT))) AS position
  FROM newest WHERE rn = 1
),
fields AS (
  SELECT crawl_id, skip, position, fetched_at AS listed_at, json_extract_string(g, '$.id') AS game_id,
         CAST(json_extract(g, '$.rank') AS BIGINT) AS rank, json_extract_string(g, '$.price') AS price,
         CAST(json_extract(g, '$.average_user_rating') AS DOUBLE) AS rating
  FROM els
),
listings AS (
  SELECT * FROM fields WHERE game_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY crawl_id, game_id ORDER BY rank NULLS LAST, skip, position) = 1
)"""

LISTING_FEED_ASOF_SQL = "WITH " + LISTINGS_CTE + """
SELECT l.crawl_id, l.game_id, l.listed_at, r.record_id,
       """ + PRICE_PARSE.format(p="l.price") + """ AS listing_price, """ + PRICE_PARSE.format(p="r.price") + """ AS feed_price,
       l.rating AS listing_rating, r.average_user_rating AS feed_rating
FROM listings l LEFT JOIN game_records r ON r.game_id = l.game_id AND r.polled_at <= l.listed_at
QUALIFY row_number() OVER (PARTITION BY l.crawl_id, l.game_id ORDER BY r.polled_at DESC NULLS LAST, r.record_id DESC) = 1"""

NEWCOMER_COHORT_REPORT_SQL = "WITH " + LISTINGS_CTE + """,
crawls AS (SELECT crawl_id, row_number() OVER (ORDER BY crawl_id) AS n FROM (SELECT DISTINCT crawl_id FROM listings)),
entries AS (SELECT game_id, min(n) AS entry FROM listings JOIN crawls USING (crawl_id) GROUP BY 1 HAVING min(n) > 1)
SELECT any_value(c.crawl_id) AS entry_crawl, CAST(later.n - e.entry AS INTEGER) AS age, count(*) AS n_games,
       count(l.game_id) AS n_listed, avg(l.rank) AS mean_rank, avg(l.rating) AS mean_rating
FROM entries e JOIN crawls c ON c.n = e.entry JOIN crawls later ON later.n >= e.entry
LEFT JOIN listings l ON l.game_id = e.game_id AND l.crawl_id = later.crawl_id
GROUP BY e.entry, later.n"""

GAME_RANKING_LIFETIME_SQL = "WITH " + CRAWL_RANKS_CTE + """
SELECT game_id, min(crawl_id) AS first_crawl, max(crawl_id) AS last_crawl, count(*) AS n_crawls,
       min(rank) AS best_rank, arg_min(crawl_id, (rank, crawl_id)) FILTER (WHERE rank IS NOT NULL) AS best_crawl
FROM ranks GROUP BY game_id"""

PAGE_RANK_CONSISTENCY_SQL = "WITH " + GAMES_CTE + """
SELECT skip, position, rank, skip + position + 1 AS expected_rank,
       CASE WHEN rank IS NULL THEN 'null_rank' ELSE 'rank_mismatch' END AS issue
FROM games WHERE rank IS NULL OR rank <> skip + position + 1
UNION ALL
SELECT min(skip), CAST(NULL AS INTEGER), rank, CAST(NULL AS BIGINT), 'rank_repeated'
FROM games WHERE rank IS NOT NULL GROUP BY rank HAVING count(DISTINCT skip) >= 2"""

PRICE_FORM = """CASE WHEN price IS NULL THEN 'null' WHEN trim(price) = '' THEN 'empty'
  WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
       AND isfinite(TRY_CAST(trim(price) AS DOUBLE)) THEN 'decimal' ELSE 'not_a_number' END"""

PRICE_FORMAT_AUDIT_SQL = "WITH " + GAMES_CTE + """,
recs AS (SELECT DISTINCT ON (record_id) price FROM game_records ORDER BY record_id),
allp AS (SELECT 'pages' AS source, price FROM games UNION ALL SELECT 'records', price FROM recs)
SELECT source, """ + PRICE_FORM + """ AS form, count(*) AS n_values,
       count(DISTINCT price) + max(CASE WHEN price IS NULL THEN 1 ELSE 0 END) AS n_distinct
FROM allp GROUP BY 1, 2"""

CATALOG_FEED_RECONCILIATION_SQL = "WITH " + GAMES_CTE + "," + CATALOG_CTE.replace("\nrecs AS", "\nrecs AS", 1) + """,
snap AS (SELECT game_id, min(rank) AS snapshot_rank FROM games WHERE game_id IS NOT NULL GROUP BY 1)
SELECT coalesce(s.game_id, c.game_id) AS game_id, s.game_id IS NOT NULL AS in_snapshot,
       c.game_id IS NOT NULL AS in_feed, s.snapshot_rank, c.rank AS feed_rank, c.rank - s.snapshot_rank AS rank_gap
FROM snap s FULL OUTER JOIN catalog c ON s.game_id = c.game_id"""

PAGE_SCHEMA_DRIFT_SQL = "WITH " + CHECKED_FETCHES_CTE + """,
els AS (SELECT page_id, unnest(json_extract(body, '$.games[*]')) AS g FROM checked WHERE reason IS NULL),
kv AS (
  SELECT page_id, g, unnest(json_keys(g)) AS key FROM els WHERE json_type(g) = 'OBJECT'
),
typed AS (SELECT page_id, key, json_type(g, '$."' || key || '"') AS t FROM kv)
SELECT key,
  CASE WHEN t IN ('BIGINT', 'UBIGINT') THEN 'integer' WHEN t = 'DOUBLE' THEN 'fraction'
       WHEN t = 'VARCHAR' THEN 'string' WHEN t = 'BOOLEAN' THEN 'boolean' WHEN t = 'NULL' THEN 'null'
       WHEN t = 'ARRAY' THEN 'array' WHEN t = 'OBJECT' THEN 'object' ELSE 'other' END AS kind,
  count(*) AS n_elements, count(DISTINCT page_id) AS n_pages
FROM typed GROUP BY 1, 2"""

RANK_VOLATILITY_SQL = "WITH " + CRAWL_RANKS_CTE + """,
h AS (
  SELECT game_id, rank, lag(rank) OVER (PARTITION BY game_id ORDER BY crawl_id) - rank AS change FROM ranks
)
SELECT game_id, count(rank) AS n_ranked, avg(rank) AS mean_rank, stddev_pop(rank) AS rank_stddev,
       count(*) FILTER (WHERE change > 0) AS n_rises, count(*) FILTER (WHERE change < 0) AS n_falls,
       max(change) FILTER (WHERE change > 0) AS largest_rise, -min(change) FILTER (WHERE change < 0) AS largest_fall
FROM h GROUP BY game_id"""
