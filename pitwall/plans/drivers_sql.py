"""Reference SQL (DuckDB) for driver results and per-driver lap figures."""

from pitwall.sources.tables_sql import RACE_TABLES_SQL

_FINAL = RACE_TABLES_SQL + """,
final_pos AS (SELECT race_file, driver, position FROM classified WHERE position IS NOT NULL)
"""

DRIVER_STATS_SQL = _FINAL + """
SELECT driver, avg(position) AS avg_position, stddev_samp(position) AS stddev_position,
       CAST(count(*) AS BIGINT) AS total_races
FROM final_pos GROUP BY driver
"""

DRIVER_CONDITIONS_SQL = _FINAL + """
SELECT f.driver,
       (CASE WHEN r.night_race THEN 'Night' ELSE 'Day' END) || ' + ' ||
       (CASE WHEN r.city_circuit THEN 'City' ELSE 'Regular' END) AS condition_type,
       avg(f.position) AS avg_position, CAST(count(DISTINCT f.race_file) AS BIGINT) AS races
FROM final_pos f JOIN races r USING (race_file) GROUP BY ALL
"""

_COMPARE = """
per_class AS (
  SELECT driver, cls, avg(position) AS a, count(DISTINCT race_file) AS n
  FROM rows_in WHERE driver IS NOT NULL GROUP BY driver, cls HAVING count(DISTINCT race_file) >= 2
)
SELECT x.driver, x.a AS avg_a, CAST(x.n AS BIGINT) AS races_a, y.a AS avg_b, CAST(y.n AS BIGINT) AS races_b,
       x.a - y.a AS difference
FROM per_class x JOIN per_class y ON x.driver = y.driver AND x.cls = {a} AND y.cls = {b}
"""

DRIVER_DAY_NIGHT_SQL = _FINAL + """,
rows_in AS (SELECT f.*, r.night_race AS cls FROM final_pos f JOIN races r USING (race_file)),
""" + _COMPARE.format(a="false", b="true")

DRIVER_CITY_REGULAR_SQL = _FINAL + """,
rows_in AS (SELECT f.*, r.city_circuit AS cls FROM final_pos f JOIN races r USING (race_file)),
""" + _COMPARE.format(a="false", b="true")

TYRE_STRATEGY_SQL = RACE_TABLES_SQL + """
SELECT * FROM (
  SELECT race_file, driver, max(position) AS final_position,
         CAST(count(DISTINCT compound) AS BIGINT) AS compounds_used, max(stint) AS pit_stops,
         avg(tyre_life) AS avg_tyre_life, avg(lap_time_in_seconds) AS avg_lap_time,
         CAST(count(*) FILTER (WHERE fresh_tyre) AS BIGINT) AS fresh_tyre_laps
  FROM final_laps GROUP BY race_file, driver) WHERE final_position IS NOT NULL
"""

CIRCUIT_TYPE_SQL = RACE_TABLES_SQL + """
SELECT l.race_file, l.driver, CAST(r.city_circuit AS INT) AS city_circuit, CAST(r.night_race AS INT) AS night_race,
       avg(l.speed_fl) AS avg_speed, avg(l.lap_time_in_seconds) AS avg_lap_time, max(l.stint) AS avg_pit_stops
FROM laps l JOIN races r USING (race_file) GROUP BY ALL
"""
