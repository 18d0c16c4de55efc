"""Reference SQL (DuckDB) for the race attractiveness metrics."""

from pitwall.sources.tables_sql import RACE_TABLES_SQL

_LABELS = "m.race_file, m.year, m.race_name, m.circuit_name, m.country"

_METRIC_CTES = """,
lead_events AS (
  SELECT DISTINCT race_file, session_time_us, driver FROM laps
  WHERE position = 1 AND deleted = false AND session_time_us IS NOT NULL
),
lead_seq AS (
  SELECT race_file, driver,
         lag(driver) OVER w AS prev, row_number() OVER w AS rn
  FROM lead_events WINDOW w AS (PARTITION BY race_file ORDER BY session_time_us, driver NULLS LAST)
),
lead_counts AS (
  SELECT race_file, CAST(count(*) FILTER (WHERE rn > 1 AND driver IS NOT NULL AND prev IS NOT NULL
                                        AND driver <> prev) AS BIGINT) AS lead_changes
  FROM lead_seq GROUP BY race_file
),
top5_kept AS (
  SELECT race_file, driver, lap_number, row_index, position FROM laps
  WHERE position <= 5 AND deleted = false AND lap_number IS NOT NULL AND pit_out_text IS NULL
),
top5_changes AS (
  SELECT race_file,
         CASE WHEN row_number() OVER w > 1 THEN abs(position - lag(position) OVER w) ELSE 0.0 END AS change
  FROM top5_kept WINDOW w AS (PARTITION BY race_file, driver ORDER BY lap_number, row_index)
),
top5 AS (
  SELECT race_file, avg(change) AS avg_top5_position_change,
         CAST(count(*) FILTER (WHERE change > 0) AS BIGINT) AS top5_changes_count
  FROM top5_changes GROUP BY race_file
),
gap_kept AS (
  SELECT race_file, lap_number, position, driver, row_index, session_time_us FROM laps
  WHERE deleted = false AND session_time_us IS NOT NULL AND position IS NOT NULL AND position <= 10
),
gaps AS (
  SELECT race_file, (session_time_us - lag(session_time_us) OVER w) / 1000000.0 AS gap
  FROM gap_kept WINDOW w AS (PARTITION BY race_file, lap_number ORDER BY position, driver NULLS LAST, row_index)
),
close AS (
  SELECT race_file, avg(gap) AS avg_gap_seconds, min(gap) AS min_gap_seconds,
         stddev_samp(gap) AS gap_volatility
  FROM gaps WHERE gap > 0 AND gap < 100 GROUP BY race_file
),
valid_last AS (
  SELECT race_file, driver, position AS final_position,
         row_number() OVER (PARTITION BY race_file, driver
                            ORDER BY lap_number IS NULL, lap_number DESC, row_index DESC) AS rk
  FROM laps WHERE position IS NOT NULL AND deleted = false
),
unpred AS (
  SELECT v.race_file, avg(abs(q.position - v.final_position)) AS avg_position_change,
         CAST(max(abs(q.position - v.final_position)) AS DOUBLE) AS max_position_change,
         CAST(count(*) AS BIGINT) AS drivers_count
  FROM qualifying q JOIN valid_last v ON q.race_file = v.race_file AND q.driver = v.driver AND v.rk = 1
  WHERE q.position IS NOT NULL GROUP BY v.race_file
),
battle_kept AS (
  SELECT race_file, driver, lap_number, row_index, position FROM laps
  WHERE position IS NOT NULL AND lap_number IS NOT NULL AND deleted = false
    AND pit_out_text IS NULL AND pit_in_text IS NULL
),
battle_changes AS (
  SELECT race_file,
         CASE WHEN row_number() OVER w > 1 AND position <> lag(position) OVER w THEN 1 ELSE 0 END AS changed
  FROM battle_kept WINDOW w AS (PARTITION BY race_file, driver ORDER BY lap_number, row_index)
),
battle AS (
  SELECT race_file, CAST(sum(changed) AS BIGINT) AS total_position_changes,
         avg(changed) AS avg_position_changes_per_driver
  FROM battle_changes GROUP BY race_file
),
merged AS (
  SELECT m.race_file, m.year, m.race_name, m.circuit_name, m.country, l.lead_changes,
         t.avg_top5_position_change, c.avg_gap_seconds, u.avg_position_change, b.total_position_changes
  FROM lead_counts l JOIN mapped_races m USING (race_file)
  LEFT JOIN top5 t USING (race_file) LEFT JOIN close c USING (race_file)
  LEFT JOIN unpred u USING (race_file) LEFT JOIN battle b USING (race_file)
),
bounds AS (
  SELECT min(lead_changes) AS l0, max(lead_changes) AS l1,
         min(avg_top5_position_change) AS t0, max(avg_top5_position_change) AS t1,
         min(avg_gap_seconds) AS g0, max(avg_gap_seconds) AS g1,
         min(avg_position_change) AS u0, max(avg_position_change) AS u1,
         min(total_position_changes) AS b0, max(total_position_changes) AS b1
  FROM merged
),
scored AS (
  SELECT merged.*,
    0.25 * (CASE WHEN l1 IS NULL OR l1 <= l0 THEN 0.0 ELSE (lead_changes - l0) / CAST(l1 - l0 AS DOUBLE) END)
  + 0.20 * (CASE WHEN t1 IS NULL OR t1 <= t0 THEN 0.0 ELSE (avg_top5_position_change - t0) / (t1 - t0) END)
  + 0.15 * (CASE WHEN g1 IS NULL OR g1 <= g0 THEN 0.0 ELSE 1.0 - (avg_gap_seconds - g0) / (g1 - g0) END)
  + 0.20 * (CASE WHEN u1 IS NULL OR u1 <= u0 THEN 0.0 ELSE (avg_position_change - u0) / (u1 - u0) END)
  + 0.20 * (CASE WHEN b1 IS NULL OR b1 <= b0 THEN 0.0
                 ELSE (total_position_changes - b0) / CAST(b1 - b0 AS DOUBLE) END) AS attractiveness_score
  FROM merged, bounds
)
"""

ATTRACTIVENESS_SQL = RACE_TABLES_SQL + _METRIC_CTES

LAST_LAP_SQL = RACE_TABLES_SQL + """
SELECT DISTINCT race_file, driver, lap_number AS last_lap, position AS final_position FROM classified
"""

LEAD_CHANGES_SQL = ATTRACTIVENESS_SQL + f"""
SELECT {_LABELS}, l.lead_changes FROM lead_counts l JOIN mapped_races m USING (race_file)
"""

TOP5_VOLATILITY_SQL = ATTRACTIVENESS_SQL + f"""
SELECT {_LABELS}, t.avg_top5_position_change, t.top5_changes_count FROM top5 t JOIN mapped_races m USING (race_file)
"""

CLOSE_RACING_SQL = ATTRACTIVENESS_SQL + f"""
SELECT {_LABELS}, c.avg_gap_seconds, c.min_gap_seconds, c.gap_volatility FROM close c JOIN mapped_races m USING (race_file)
"""

UNPREDICTABILITY_SQL = ATTRACTIVENESS_SQL + f"""
SELECT {_LABELS}, u.avg_position_change, u.max_position_change, u.drivers_count
FROM unpred u JOIN mapped_races m USING (race_file)
"""

BATTLE_INTENSITY_SQL = ATTRACTIVENESS_SQL + f"""
SELECT {_LABELS}, b.total_position_changes, b.avg_position_changes_per_driver
FROM battle b JOIN mapped_races m USING (race_file)
"""

COMPOSITE_SCORE_SQL = ATTRACTIVENESS_SQL + """
SELECT race_file, year, race_name, circuit_name, country, lead_changes, avg_top5_position_change,
       avg_gap_seconds, avg_position_change, total_position_changes, attractiveness_score FROM scored
"""

TOP_RACES_SQL = ATTRACTIVENESS_SQL + """,
metric_values AS (
  SELECT race_file, year, race_name, 'lead_changes' AS metric, CAST(lead_changes AS DOUBLE) AS value, false AS asc_order FROM scored
  UNION ALL SELECT race_file, year, race_name, 'avg_top5_position_change', avg_top5_position_change, false FROM scored
  UNION ALL SELECT race_file, year, race_name, 'avg_gap_seconds', avg_gap_seconds, true FROM scored
  UNION ALL SELECT race_file, year, race_name, 'avg_position_change', avg_position_change, false FROM scored
  UNION ALL SELECT race_file, year, race_name, 'total_position_changes', CAST(total_position_changes AS DOUBLE), false FROM scored
  UNION ALL SELECT race_file, year, race_name, 'attractiveness_score', attractiveness_score, false FROM scored
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY metric ORDER BY CASE WHEN asc_order THEN value ELSE -value END
                                NULLS LAST, race_file) AS rk
  FROM metric_values
)
SELECT metric, CAST(rk AS INT) AS rank, race_file, race_name || ' (' || CAST(year AS VARCHAR) || ')' AS label, value
FROM ranked WHERE rk <= 15
"""
