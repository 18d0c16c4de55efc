"""The cleaned race tables written as DuckDB SQL (a WITH prefix).

Used as an independent statement of what the Spark tables contain: a
query's reference SQL is this prefix followed by its own SELECT, run over
views named like the raw tables.  Weather samples are not defined here,
because "first copy in stored order" needs the stored row position, which
a plain view does not carry.
"""

from __future__ import annotations

INTERVAL_RE = r"^\s*(-?\d+) days \+?(\d+):(\d{1,2}):(\d{1,2}(?:\.\d{1,9})?)\s*$"
FILE_RE = r"^(\d+)-(\d+)-(.*)-Race(-weather)?\.csv$"


def micros_sql(col: str) -> str:
    """DuckDB expression: exact microseconds of a duration text column."""
    p = f"'{INTERVAL_RE}'"
    return (
        f"(CASE WHEN regexp_matches({col}, {p}) THEN "
        f"CAST(regexp_extract({col}, {p}, 1) AS BIGINT) * 86400000000 + "
        f"CAST(regexp_extract({col}, {p}, 2) AS BIGINT) * 3600000000 + "
        f"CAST(regexp_extract({col}, {p}, 3) AS BIGINT) * 60000000 + "
        f"CAST(round(CAST(regexp_extract({col}, {p}, 4) AS DECIMAL(20,9)) * 1000000) AS BIGINT) END)"
    )


def seconds_sql(col: str) -> str:
    return f"({micros_sql(col)} / 1000000.0)"


def file_part_sql(col: str, group: int, cast: str | None = None) -> str:
    e = f"(CASE WHEN regexp_matches({col}, '{FILE_RE}') THEN regexp_extract({col}, '{FILE_RE}', {group}) END)"
    return f"TRY_CAST({e} AS {cast})" if cast else e


def clean_text_sql(col: str) -> str:
    return f"regexp_replace({col}, '^[\\s\"]+|[\\s\"]+$', '', 'g')"


RACE_TABLES_SQL = f"""
WITH laps AS (
  SELECT DISTINCT ON (file_name, row_index)
    file_name AS race_file, row_index,
    {file_part_sql('file_name', 2, 'INT')} AS year,
    {file_part_sql('file_name', 3)} AS race_name,
    {file_part_sql('file_name', 1, 'BIGINT')} AS file_number,
    driver, driver_number, team, lap_number,
    {micros_sql('time')} AS session_time_us,
    {seconds_sql('time')} AS session_time_s,
    {seconds_sql('lap_time')} AS lap_time_s,
    {seconds_sql('pit_in_time')} AS pit_in_s,
    {seconds_sql('pit_out_time')} AS pit_out_s,
    position, compound, stint, tyre_life, fresh_tyre, deleted, speed_fl, speed_st,
    lap_start_date, lap_time_in_seconds,
    time AS time_text, pit_out_time AS pit_out_text, pit_in_time AS pit_in_text
  FROM lap_log
),
race_files AS (
  SELECT file_name AS race_file,
         {file_part_sql('file_name', 2, 'INT')} AS year,
         {file_part_sql('file_name', 3)} AS race_name,
         {file_part_sql('file_name', 1, 'BIGINT')} AS file_number,
         min(row_index) AS first_row_index,
         CAST(arg_min(lap_start_date, row_index) AS DATE) AS race_date
  FROM lap_log GROUP BY file_name
),
race_names AS (SELECT DISTINCT race_name FROM race_files WHERE race_name IS NOT NULL),
circuit_hits AS (
  SELECT n.race_name, k.circuit_id, k.keyword_id, lower(k.keyword) = lower(n.race_name) AS exact,
         row_number() OVER (PARTITION BY n.race_name
                            ORDER BY (lower(k.keyword) = lower(n.race_name)) DESC, k.keyword_id) AS rk
  FROM race_names n JOIN name_keywords k
    ON k.kind = 'circuit' AND contains(lower(n.race_name), lower(k.keyword))
),
circuit_of_name AS (
  SELECT n.race_name, h.circuit_id, h.keyword_id, h.exact
  FROM race_names n LEFT JOIN (SELECT * FROM circuit_hits WHERE rk = 1) h USING (race_name)
),
name_flags AS (
  SELECT n.race_name,
    EXISTS (SELECT 1 FROM name_keywords k WHERE k.kind = 'city' AND contains(n.race_name, k.keyword)) AS city_circuit,
    EXISTS (SELECT 1 FROM name_keywords k WHERE k.kind = 'night' AND contains(n.race_name, k.keyword)) AS night_race
  FROM race_names n
),
races AS (
  SELECT f.race_file, f.year, f.race_name, f.race_date, c.circuit_id,
         coalesce(g.city_circuit, false) AS city_circuit, coalesce(g.night_race, false) AS night_race,
         f.file_number, f.first_row_index
  FROM race_files f LEFT JOIN circuit_of_name c USING (race_name) LEFT JOIN name_flags g USING (race_name)
),
circuits AS (
  SELECT CAST(circuit_id AS INT) AS circuit_id, {clean_text_sql('circuit_ref')} AS circuit_ref,
         {clean_text_sql('name')} AS name, {clean_text_sql('location')} AS location,
         {clean_text_sql('country')} AS country, lat, lng,
         TRY_CAST(CASE WHEN {clean_text_sql('alt')} IN ('\\N', '') THEN NULL ELSE {clean_text_sql('alt')} END AS INT) AS alt
  FROM circuit_info
),
mapped_races AS (
  SELECT r.*, c.name AS circuit_name, c.country
  FROM races r JOIN circuits c ON r.circuit_id = c.circuit_id
),
race_rounds AS (
  SELECT race_file, year,
         CAST(row_number() OVER (PARTITION BY year ORDER BY race_date NULLS LAST, file_number, race_file) AS INT) AS round
  FROM races
),
round_mapping AS (
  SELECT c.ext_race_id, r.race_file, r.year, r.round
  FROM race_calendar c JOIN race_rounds r ON c.year = r.year AND c.round = r.round
),
driver_codes AS (
  SELECT driver_id,
         CASE WHEN {clean_text_sql('code')} IN ('\\N', '') THEN NULL ELSE {clean_text_sql('code')} END AS code
  FROM driver_info
),
known_codes AS (
  SELECT driver_id, code FROM driver_codes
  WHERE code IN (SELECT driver FROM lap_log WHERE driver IS NOT NULL)
),
quali_loaded AS (
  SELECT q.qualify_id, m.race_file, k.code AS driver,
         TRY_CAST(CASE WHEN q.position = '\\N' THEN NULL ELSE q.position END AS INT) AS position,
         CASE WHEN q.q1 = '\\N' THEN NULL ELSE q.q1 END AS q1,
         CASE WHEN q.q2 = '\\N' THEN NULL ELSE q.q2 END AS q2,
         CASE WHEN q.q3 = '\\N' THEN NULL ELSE q.q3 END AS q3,
         (m.race_file IS NOT NULL AND k.code IS NOT NULL) AS loaded
  FROM quali_log q
  LEFT JOIN round_mapping m ON q.ext_race_id = m.ext_race_id
  LEFT JOIN known_codes k ON q.ext_driver_id = k.driver_id
),
qualifying AS (
  SELECT DISTINCT ON (qualify_id) qualify_id, race_file, driver, position, q1, q2, q3
  FROM quali_loaded WHERE loaded
),
last_laps AS (
  SELECT race_file, driver, max(lap_number) AS lap_number
  FROM laps WHERE driver IS NOT NULL AND lap_number IS NOT NULL GROUP BY race_file, driver
),
final_laps AS (
  SELECT l.* FROM laps l JOIN last_laps x
    ON l.race_file = x.race_file AND l.driver = x.driver AND l.lap_number = x.lap_number
),
classified AS (SELECT * FROM final_laps WHERE deleted = false)
"""
