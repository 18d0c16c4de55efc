"""Reference SQL (DuckDB) for tyre stints and lap-time statistics."""

from pitwall.sources.tables_sql import RACE_TABLES_SQL, micros_sql

_STINTS = RACE_TABLES_SQL + """,
stint_laps AS (
  SELECT race_file, row_index, driver, lap_number, compound, tyre_life FROM laps
  WHERE compound IN ('SOFT', 'MEDIUM', 'HARD') AND tyre_life IS NOT NULL
),
stint_flags AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 OR compound <> lag(compound) OVER w
                      OR tyre_life < lag(tyre_life) OVER w THEN 1 ELSE 0 END AS is_new
  FROM stint_laps WINDOW w AS (PARTITION BY race_file, driver ORDER BY lap_number NULLS LAST, row_index)
),
stint_rows AS (
  SELECT *, CAST(sum(is_new) OVER (PARTITION BY race_file, driver ORDER BY lap_number NULLS LAST, row_index
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS stint_no
  FROM stint_flags
),
stint_lengths AS (
  SELECT race_file, driver, compound, stint_no, count(*) AS laps FROM stint_rows GROUP BY ALL
),
laptimes AS (
  SELECT race_file, row_index, compound AS tire_compound, lap_time_in_seconds AS lap_time_s FROM laps
  WHERE compound IN ('SOFT', 'MEDIUM', 'HARD') AND lap_time_in_seconds IS NOT NULL
    AND lap_time_in_seconds > 0 AND deleted = false
)
"""

STINT_IDS_SQL = _STINTS + "SELECT race_file, row_index, driver, lap_number, compound, stint_no FROM stint_rows"

STINT_STATS_SQL = _STINTS + """
SELECT compound AS tire_compound, CAST(count(*) AS BIGINT) AS total_stints, avg(laps) AS avg_laps,
       stddev_samp(laps) AS std_laps, CAST(min(laps) AS BIGINT) AS min_laps, CAST(max(laps) AS BIGINT) AS max_laps,
       quantile_cont(laps, 0.5) AS median_laps, stddev_samp(laps) / sqrt(count(*)) AS se_laps
FROM stint_lengths GROUP BY compound
"""

STINT_DIST_SQL = _STINTS + """,
one_flags AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 OR tyre_life < lag(tyre_life) OVER w THEN 1 ELSE 0 END AS is_new
  FROM stint_laps WINDOW w AS (PARTITION BY race_file, driver, compound ORDER BY lap_number NULLS LAST, row_index)
),
one_rows AS (
  SELECT *, CAST(sum(is_new) OVER (PARTITION BY race_file, driver, compound
                                   ORDER BY lap_number NULLS LAST, row_index
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS stint_no
  FROM one_flags
)
SELECT compound, race_file, driver, stint_no, CAST(count(*) AS BIGINT) AS laps FROM one_rows GROUP BY ALL
"""

LAPTIME_STATS_SQL = _STINTS + """
SELECT tire_compound, CAST(count(*) AS BIGINT) AS total_laps, avg(lap_time_s) AS avg_lap_time_s,
       stddev_samp(lap_time_s) AS std_lap_time_s, min(lap_time_s) AS min_lap_time_s,
       max(lap_time_s) AS max_lap_time_s, quantile_cont(lap_time_s, 0.5) AS median_lap_time_s,
       stddev_samp(lap_time_s) / sqrt(count(*)) AS se_lap_time_s
FROM laptimes GROUP BY tire_compound
"""

LAPTIME_DIST_SQL = _STINTS + "SELECT race_file, row_index, tire_compound, lap_time_s FROM laptimes"

IQR_FILTER_SQL = _STINTS + """,
q AS (SELECT tire_compound, quantile_cont(lap_time_s, 0.25) AS q1, quantile_cont(lap_time_s, 0.75) AS q3
      FROM laptimes GROUP BY tire_compound)
SELECT l.tire_compound, l.race_file, l.row_index, l.lap_time_s FROM laptimes l JOIN q USING (tire_compound)
WHERE l.lap_time_s BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
"""

_CLEAN_STINTS = _STINTS + """,
clean AS (
  SELECT s.race_file, s.driver, s.compound, s.stint_no, s.tyre_life AS x, l.lap_time_in_seconds AS y, l.session_time_us AS time_us
  FROM stint_rows s JOIN laps l USING (race_file, row_index) JOIN (SELECT DISTINCT file_name, row_index, track_status FROM lap_log) t
    ON t.file_name = s.race_file AND t.row_index = s.row_index
  WHERE s.driver IS NOT NULL AND y > 0 AND l.deleted = false AND pit_in_text IS NULL AND pit_out_text IS NULL AND track_status = 1
)"""

STINT_DEGRADATION_SQL = _CLEAN_STINTS + """,
stint_slopes AS (
  SELECT compound, count(*) AS n, regr_slope(y, x) AS slope, regr_sxy(y, x) AS sxy, regr_sxx(y, x) AS sxx
  FROM clean GROUP BY race_file, driver, compound, stint_no HAVING min(x) < max(x)
)
SELECT compound AS tire_compound, count(*) AS stints, CAST(sum(n) AS BIGINT) AS laps, median(slope) AS median_slope,
       sum(sxy) / sum(sxx) AS common_slope
FROM stint_slopes GROUP BY compound
"""

LAP_TIME_BY_FUEL_SQL = _CLEAN_STINTS + f""",
fuel AS (
  SELECT file_name, driver, time_us, max_by(fuel_kg, reading_id) AS kg
  FROM (SELECT DISTINCT *, {micros_sql('time')} AS time_us FROM fuel_log WHERE fuel_kg IS NOT NULL) GROUP BY file_name, driver, time_us
),
full_tanks AS (SELECT file_name, driver, min_by(kg, time_us) AS full_kg FROM fuel GROUP BY file_name, driver),
corrected AS (
  SELECT c.*, full_kg - kg AS burnt
  FROM clean c ASOF JOIN fuel f ON f.file_name = c.race_file AND f.driver = c.driver AND f.time_us <= c.time_us
  JOIN full_tanks t ON t.file_name = c.race_file AND t.driver = c.driver
)
SELECT race_file, driver, stint_no, compound, count(*) AS laps, avg(burnt) AS avg_burnt_kg, avg(y) AS avg_lap_s,
       avg(y + 0.03 * burnt) AS avg_corrected_s
FROM corrected GROUP BY race_file, driver, stint_no, compound
"""
