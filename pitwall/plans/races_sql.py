"""Reference SQL (DuckDB) for race records, ingest and data-quality jobs."""

from pitwall.sources.tables_sql import RACE_TABLES_SQL, file_part_sql, seconds_sql

BUILD_RACES_SQL = RACE_TABLES_SQL + """
SELECT race_file, year, race_name, race_date, circuit_id, city_circuit, night_race FROM races
"""

RACE_DATE_SQL = RACE_TABLES_SQL + "SELECT race_file, first_row_index, race_date FROM race_files"

KEYWORD_CLASSIFY_SQL = RACE_TABLES_SQL + "SELECT race_name, circuit_id, keyword_id, exact FROM circuit_of_name"

NAME_FLAGS_SQL = RACE_TABLES_SQL + "SELECT race_name, city_circuit, night_race FROM name_flags"

ROUND_MAPPING_SQL = RACE_TABLES_SQL + "SELECT ext_race_id, race_file, year, round FROM round_mapping"

LOAD_CIRCUITS_SQL = RACE_TABLES_SQL + "SELECT * FROM circuits"

REMAP_REPORT_SQL = RACE_TABLES_SQL + """
SELECT race_file, year, race_name,
       (SELECT CAST(count(*) AS BIGINT) FROM races WHERE circuit_id IS NOT NULL) AS mapped_total,
       (SELECT CAST(count(*) AS BIGINT) FROM races WHERE circuit_id IS NULL) AS unmapped_total
FROM races WHERE circuit_id IS NULL
"""

LOAD_QUALIFYING_SQL = RACE_TABLES_SQL + """
SELECT qualify_id, race_file, driver, position, q1, q2, q3,
       (SELECT CAST(count(*) AS BIGINT) FROM quali_loaded WHERE NOT loaded) AS skipped_rows
FROM quali_loaded WHERE loaded
"""

INGEST_LAPS_SQL = RACE_TABLES_SQL + """
SELECT race_file, row_index, year, race_name, driver, team, lap_number, session_time_s, lap_time_s,
       pit_in_s, pit_out_s, position, compound, stint, tyre_life, fresh_tyre, deleted, speed_fl,
       lap_start_date
FROM laps
"""

FILE_NAME_PARSE_SQL = f"""
SELECT file_name, {file_part_sql('file_name', 1, 'BIGINT')} AS file_number,
       {file_part_sql('file_name', 2, 'INT')} AS year, {file_part_sql('file_name', 3)} AS race_name,
       CASE WHEN NOT regexp_matches(file_name, '^(\\d+)-(\\d+)-(.*)-Race(-weather)?\\.csv$') THEN NULL
            WHEN suffix(file_name, '-Race-weather.csv') THEN 'weather' ELSE 'laps' END AS kind
FROM (SELECT file_name FROM lap_log UNION SELECT file_name FROM weather_log)
"""

_WEATHER_LINK_CTES = RACE_TABLES_SQL + f""",
weather_files AS (
  SELECT file_name AS weather_file,
         {file_part_sql('file_name', 1, 'BIGINT')} - 1 AS n, {file_part_sql('file_name', 2, 'INT')} AS y,
         {file_part_sql('file_name', 3)} AS r,
         CAST(count(*) AS BIGINT) AS rows_read, CAST(count(DISTINCT row_index) AS BIGINT) AS samples
  FROM weather_log GROUP BY file_name
),
links AS (
  SELECT w.weather_file, f.race_file, w.samples, w.rows_read
  FROM weather_files w LEFT JOIN race_files f ON f.file_number = w.n AND f.year = w.y AND f.race_name = w.r
)
"""

WEATHER_LINK_SQL = _WEATHER_LINK_CTES + "SELECT weather_file, race_file, samples FROM links"

INGEST_AUDIT_SQL = _WEATHER_LINK_CTES + """
SELECT file_name, 'laps' AS kind, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(DISTINCT row_index) AS BIGINT) AS rows_kept,
       CAST(count(*) - count(DISTINCT row_index) AS BIGINT) AS rows_dropped, true AS linked
FROM lap_log GROUP BY file_name
UNION ALL
SELECT weather_file, 'weather', rows_read, samples, rows_read - samples, race_file IS NOT NULL FROM links
"""

QUARANTINE_BAD_LAPS_SQL = RACE_TABLES_SQL + """
SELECT race_file, row_index,
  CASE WHEN driver IS NULL THEN 'no_driver'
       WHEN lap_number IS NULL THEN 'no_lap'
       WHEN session_time_us IS NULL THEN 'bad_time'
       WHEN speed_st IS NOT NULL AND NOT (speed_st BETWEEN 50 AND 400) THEN 'bad_speed'
       WHEN lap_time_in_seconds IS NOT NULL AND NOT (lap_time_in_seconds > 0) THEN 'bad_lap_time' END AS reason
FROM laps
WHERE driver IS NULL OR lap_number IS NULL OR session_time_us IS NULL
   OR (speed_st IS NOT NULL AND NOT (speed_st BETWEEN 50 AND 400))
   OR (lap_time_in_seconds IS NOT NULL AND NOT (lap_time_in_seconds > 0))
"""

DQ_NOT_NULL_SQL = """
SELECT 'lap_log' AS table_name, c AS column_name, rows, null_rows FROM (
  SELECT CAST(count(*) AS BIGINT) AS rows,
         CAST(count(*) FILTER (WHERE time IS NULL OR time IN ('\\N', '')) AS BIGINT) AS "time",
         CAST(count(*) FILTER (WHERE driver IS NULL OR driver IN ('\\N', '')) AS BIGINT) AS driver,
         CAST(count(*) FILTER (WHERE driver_number IS NULL) AS BIGINT) AS driver_number,
         CAST(count(*) FILTER (WHERE lap_number IS NULL) AS BIGINT) AS lap_number
  FROM lap_log) UNPIVOT (null_rows FOR c IN ("time", driver, driver_number, lap_number))
UNION ALL
SELECT 'weather_log', 'time', CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE time IS NULL OR time IN ('\\N', '')) AS BIGINT) FROM weather_log
UNION ALL
SELECT 'quali_log', 'ext_race_id', CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE ext_race_id IS NULL) AS BIGINT) FROM quali_log
UNION ALL
SELECT 'quali_log', 'ext_driver_id', CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE ext_driver_id IS NULL) AS BIGINT) FROM quali_log
"""

del seconds_sql
