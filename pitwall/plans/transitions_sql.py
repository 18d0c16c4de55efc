"""Reference SQL (DuckDB) for qualifying-to-final transitions."""

from pitwall.sources.tables_sql import RACE_TABLES_SQL

_PAIRS = RACE_TABLES_SQL + """,
pairs AS (
  SELECT f.race_file, q.position AS quali_position, CAST(f.position AS INT) AS final_position
  FROM qualifying q JOIN final_laps f ON q.race_file = f.race_file AND q.driver = f.driver
  WHERE q.position IS NOT NULL AND f.position IS NOT NULL
)
"""

POSITION_TRANSITION_SQL = _PAIRS + """
SELECT quali_position, final_position, CAST(count(*) AS BIGINT) AS transitions FROM pairs GROUP BY ALL
"""

TRANSITION_PCT_SQL = _PAIRS + """
SELECT quali_position, final_position,
       count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY quali_position) AS pct
FROM pairs GROUP BY quali_position, final_position
"""

TRANSITION_CITY_SQL = _PAIRS + """
SELECT r.city_circuit, quali_position, final_position, CAST(count(*) AS BIGINT) AS transitions
FROM pairs JOIN races r USING (race_file) GROUP BY ALL
"""

TRANSITION_NIGHT_SQL = _PAIRS + """
SELECT r.night_race, quali_position, final_position, CAST(count(*) AS BIGINT) AS transitions
FROM pairs JOIN races r USING (race_file) GROUP BY ALL
"""
