"""DuckDB statements for the graph and summary jobs whose answers are exact."""

from meeplelens.plans.records_sql import RGM_CTE

MECHANIC_GRAPH_COMPONENTS_SQL = "WITH RECURSIVE " + RGM_CTE.lstrip() + """,
nodes AS (SELECT DISTINCT mechanics AS node FROM members),
pairs AS (
  SELECT a.mechanics AS a, b.mechanics AS b FROM members a JOIN members b
  ON a.game_id = b.game_id AND a.mechanics < b.mechanics GROUP BY 1, 2 HAVING count(*) >= 20
),
edges AS (SELECT a, b FROM pairs UNION ALL SELECT b, a FROM pairs),
reach(node, other) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT r.node, e.b FROM reach r JOIN edges e ON r.other = e.a
),
comp AS (SELECT node, min(other) AS component FROM reach GROUP BY node),
deg AS (SELECT a AS node, count(*) AS degree FROM edges GROUP BY a)
SELECT c.node AS mechanics, c.component, count(*) OVER (PARTITION BY c.component) AS size,
       coalesce(d.degree, 0) AS degree
FROM comp c LEFT JOIN deg d USING (node)"""

APPROX_HEAVY_MECHANICS_SQL = """
WITH recs AS (SELECT DISTINCT ON (record_id) * FROM game_records ORDER BY record_id),
entries AS (SELECT unnest(mechanics).id AS mechanic_id FROM recs),
counts AS (SELECT mechanic_id, count(*) AS est_count FROM entries WHERE mechanic_id IS NOT NULL GROUP BY 1)
SELECT mechanic_id, est_count FROM counts
WHERE est_count >= 0.01 * (SELECT sum(est_count) FROM counts)"""
