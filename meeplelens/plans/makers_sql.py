"""DuckDB statements that state what the reports on makers return."""

from meeplelens.plans.records_sql import CATALOG_CTE

CREDITED_CTE = CATALOG_CTE + """,
names AS (SELECT maker_id, any_value(name) AS name FROM makers GROUP BY maker_id),
credited AS (
  SELECT DISTINCT c.role, c.maker_id, n.name AS maker, g.game_id, g.year_published,
         g.average_user_rating AS rating, CASE WHEN NOT isnan(g.average_user_rating) THEN g.average_user_rating END AS rated
  FROM game_credits c JOIN names n USING (maker_id) JOIN catalog g USING (game_id)
)"""

PUBLISHER_RATING_REPORT_SQL = "WITH " + CREDITED_CTE + """
SELECT maker_id, maker AS publisher, count(*) AS count, avg(rated) AS average_rating
FROM credited WHERE role = 'publisher' GROUP BY 1, 2 HAVING count(*) >= 3
ORDER BY average_rating DESC NULLS LAST, maker_id"""

DESIGNER_TRACK_RECORD_SQL = "WITH " + CREDITED_CTE + """,
d AS (SELECT * FROM credited WHERE role = 'designer' AND year_published IS NOT NULL)
SELECT a.maker_id, a.game_id, a.maker AS designer, a.year_published, a.rating,
       count(b.game_id) AS n_earlier, avg(b.rated) AS earlier_rating
FROM d a LEFT JOIN d b ON b.maker_id = a.maker_id AND b.year_published < a.year_published
GROUP BY ALL"""
