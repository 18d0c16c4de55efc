"""Reference SQL (DuckDB) for race results, championship tables and safety-car periods."""

from pitwall.plans.results import POINTS
from pitwall.sources.tables_sql import RACE_TABLES_SQL

_RESULTS = RACE_TABLES_SQL + """,
finishes AS (
  SELECT DISTINCT ON (race_file, driver) race_file, driver, team, lap_number AS laps_completed, session_time_s AS finish_time_s
  FROM laps WHERE driver IS NOT NULL AND lap_number IS NOT NULL
  ORDER BY race_file, driver, lap_number DESC, session_time_s NULLS LAST, row_index
),
results AS (
  SELECT *, CAST(row_number() OVER w AS INT) AS place, first_value(laps_completed) OVER w - laps_completed AS laps_down,
         CASE WHEN first_value(laps_completed) OVER w = laps_completed
              THEN finish_time_s - first_value(finish_time_s) OVER w END AS gap_s
  FROM finishes WINDOW w AS (PARTITION BY race_file ORDER BY laps_completed DESC, finish_time_s NULLS LAST, driver)
)
"""

RACE_CLASSIFICATION_SQL = _RESULTS + """
SELECT race_file, driver, team, place, laps_completed, finish_time_s, laps_down, gap_s FROM results
"""

SEASON_STANDINGS_SQL = _RESULTS + f""",
entries AS (
  SELECT CAST(split_part(race_file, '-', 2) AS INT) AS year, unnest(['driver', 'team']) AS kind, unnest([driver, team]) AS name,
         race_file, place, coalesce({list(POINTS)}[place], 0) AS points
  FROM results
),
totals AS (
  SELECT year, kind, name, count(DISTINCT race_file) AS races, count(*) FILTER (place = 1) AS wins,
         count(*) FILTER (place <= 3) AS podiums, CAST(sum(points) AS BIGINT) AS points
  FROM entries GROUP BY year, kind, name
)
SELECT *, CAST(row_number() OVER (PARTITION BY year, kind ORDER BY points DESC, wins DESC, name) AS INT) AS standing FROM totals
"""

SAFETY_CAR_PERIODS_SQL = """
WITH rows AS (SELECT DISTINCT ON (file_name, row_index) * FROM lap_log WHERE lap_number IS NOT NULL),
neutralised AS (SELECT DISTINCT file_name, lap_number FROM rows WHERE contains(CAST(track_status AS VARCHAR), '4')),
numbered AS (
  SELECT *, lap_number - row_number() OVER (PARTITION BY file_name ORDER BY lap_number) AS stretch FROM neutralised
),
periods AS (
  SELECT file_name, min(lap_number) AS first_lap, max(lap_number) AS last_lap FROM numbered GROUP BY file_name, stretch
),
leaders AS (
  SELECT file_name, lap_number, min(driver) AS leader FROM rows WHERE position = 1 AND driver IS NOT NULL
  GROUP BY file_name, lap_number HAVING count(DISTINCT driver) = 1
)
SELECT p.file_name AS race_file, CAST(row_number() OVER (PARTITION BY p.file_name ORDER BY first_lap) AS INT) AS period_no,
       first_lap, last_lap,
       (SELECT count(DISTINCT driver) FROM rows r WHERE r.file_name = p.file_name AND r.lap_number BETWEEN first_lap AND last_lap) AS cars,
       (SELECT count(DISTINCT driver) FROM rows r WHERE r.file_name = p.file_name AND r.lap_number BETWEEN first_lap AND last_lap
          AND pit_in_time IS NOT NULL) AS cars_pitted,
       b.leader AS leader_before, a.leader AS leader_after
FROM periods p LEFT JOIN leaders b ON b.file_name = p.file_name AND b.lap_number = first_lap - 1
               LEFT JOIN leaders a ON a.file_name = p.file_name AND a.lap_number = last_lap + 1
"""
