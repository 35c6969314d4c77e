"""What the jobs return, stated as plain SQL in DuckDB's dialect.

These statements run over views named after the plant tables. They are
written the direct way, with row-level joins and plain range predicates, so
that the tests can check the Spark plans (binned range joins, per-instant and
per-minute pre-aggregation, conditional pivots) against an independent
statement of the same semantics. Figures are rounded as the jobs round them.
"""

from __future__ import annotations

from millgain.config import REGIMES, REPORT_LABELS

REPORT_CELLS = [f"caso{r}{label}" for label in REPORT_LABELS for r in REGIMES]


def _r(expr: str) -> str:
    return f"(round(({expr}) + 1e-9, 4) + 0.0)"


def _shift(col: str) -> str:
    return f"(date_trunc('day', {col}) + to_hours(CAST(hour({col}) // 4 * 4 AS BIGINT)))"


GATE = """CASE WHEN l.related_equipment = 13 THEN t.value > 700
               WHEN l.related_equipment BETWEEN 9 AND 12 THEN t.value > 160
               WHEN l.related_equipment < 9 THEN t.value > 155
               ELSE false END"""


def schedule_ctes(since: str | None = None) -> str:
    """CTEs sched, shifts_all, closed, recs, unit_rows, anchors."""
    cut = f"AND created_at >= TIMESTAMP '{since}'" if since else ""
    return f"""
sched AS (
  SELECT i.created_at AS issued_ts, r.created_at AS implemented_ts
  FROM (SELECT DISTINCT created_at FROM issued WHERE created_at IS NOT NULL {cut}) i
  LEFT JOIN (SELECT DISTINCT created_at FROM recom_implemented WHERE created_at IS NOT NULL) r
    ON i.created_at = r.created_at),
sched_s AS (SELECT {_shift('issued_ts')} AS shift_start, issued_ts, implemented_ts FROM sched),
last_batch AS (SELECT shift_start, max(implemented_ts) AS batch_ts, count(*) AS n_issue_times
               FROM sched_s GROUP BY shift_start),
bounds AS (SELECT min(shift_start) AS lo, max(shift_start) AS hi FROM sched_s),
grid AS (SELECT unnest(generate_series(lo, hi, INTERVAL 4 HOUR)) AS shift_start FROM bounds WHERE lo IS NOT NULL),
shifts_all AS (SELECT g.shift_start, b.batch_ts, coalesce(b.n_issue_times, 0) AS n_issue_times
               FROM grid g LEFT JOIN last_batch b ON g.shift_start = b.shift_start),
closed AS (SELECT * FROM shifts_all WHERE shift_start < (SELECT hi FROM bounds)),
recs AS (SELECT c.shift_start, c.batch_ts, r.id, r.updated_at, r.n_molino
         FROM closed c JOIN recom_implemented r ON r.created_at = c.batch_ts
         WHERE r.entre_limites IS NOT TRUE),
unit_rows AS (SELECT r.shift_start, r.batch_ts, r.id, r.updated_at, u.unit_id, u.tag, u.unit_label
              FROM recs r JOIN units u ON r.n_molino = u.unit_id),
anchors AS (SELECT shift_start, unit_id, batch_ts, min(updated_at) AS action_ts, tag, unit_label
            FROM unit_rows WHERE updated_at IS NOT NULL
            GROUP BY shift_start, unit_id, batch_ts, tag, unit_label)"""


VALID_CTE = f"""
valid AS (
  SELECT t.tag, t.timestamp, t.value, h.value AS hl, l.related_equipment
  FROM input_tags t
  JOIN limits_tags l ON t.tag = l.tag
  JOIN input_tags h ON h.tag = l.taghl AND h.timestamp = t.timestamp
  LEFT JOIN input_tags ll ON ll.tag = l.tagll AND ll.timestamp = t.timestamp
  WHERE t.timestamp IS NOT NULL AND t.value IS NOT NULL AND NOT isnan(t.value)
    AND ({GATE})
    AND h.value IS NOT NULL AND NOT isnan(h.value))"""


def window_ctes(block_minutes: int = 60, x: str = "") -> str:
    """CTEs from ``anchors`` and ``valid`` to ``gains``; ``x`` ends the name of each but ``anchors``."""
    b = int(block_minutes)
    return f"""
lb{x} AS (SELECT a.shift_start, a.unit_id, v.timestamp, v.value, v.hl
       FROM anchors a JOIN valid{x} v ON v.tag = a.tag
        AND v.timestamp BETWEEN a.batch_ts - INTERVAL 60 MINUTE AND a.batch_ts),
la{x} AS (SELECT a.shift_start, a.unit_id, v.timestamp, v.value, v.hl
       FROM anchors a JOIN valid{x} v ON v.tag = a.tag
        AND v.timestamp BETWEEN a.action_ts AND a.action_ts + INTERVAL 60 MINUTE),
buckets{x} AS (SELECT shift_start, unit_id,
                   date_trunc('hour', timestamp) + to_minutes(CAST(minute(timestamp) // 15 * 15 AS BIGINT)) AS bucket_start,
                   avg(value) AS value_mean, avg(hl) AS hl_mean, count(*) AS n_rows
            FROM lb{x} GROUP BY ALL),
base{x} AS (SELECT shift_start, unit_id, avg(value_mean) AS baseline, avg(hl_mean) AS baseline_limit,
                count(*) AS n_buckets FROM buckets{x} GROUP BY ALL),
regimes{x} AS (SELECT *, CASE WHEN baseline >= 0.9 * baseline_limit THEN 1 ELSE 2 END AS regime FROM base{x}),
la_o{x} AS (SELECT *, date_trunc('day', min(timestamp) OVER (PARTITION BY shift_start, unit_id)) AS o FROM la{x}),
blocks{x} AS (SELECT shift_start, unit_id,
                  o + to_minutes(CAST((epoch_us(timestamp) - epoch_us(o)) // {60_000_000 * b} * {b} AS BIGINT)) AS bloque,
                  avg(value) AS promedio_tph, avg(hl) AS promedio_hl
           FROM la_o{x} GROUP BY ALL),
paired{x} AS (SELECT k.shift_start, k.unit_id, k.bloque, k.promedio_tph, r.baseline, r.baseline_limit, r.regime
           FROM blocks{x} k JOIN regimes{x} r ON k.shift_start = r.shift_start AND k.unit_id = r.unit_id),
gains{x} AS (SELECT p.shift_start, p.unit_id, a.unit_label, p.regime,
                 sum((p.promedio_tph - p.baseline) * {b} / 60.0) AS gain, count(*) AS n_blocks
          FROM paired{x} p JOIN anchors a ON p.shift_start = a.shift_start AND p.unit_id = a.unit_id
          GROUP BY ALL)"""


def scoring_ctes(block_minutes: int = 60, since: str | None = None) -> str:
    """CTEs up to ``gains`` (shift_start, unit_id, unit_label, regime, gain, n_blocks)."""
    return schedule_ctes(since) + "," + VALID_CTE + "," + window_ctes(block_minutes)


def report_select(source: str = "closed") -> str:
    cells = ",\n  ".join(
        f"CASE WHEN s.batch_ts IS NULL THEN NULL ELSE "
        f"{_r(f'coalesce(sum(g.gain) FILTER (WHERE g.regime = {c[4]} AND g.unit_label = ' + repr(c[5:]) + '), 0.0)')} END AS {c}"
        for c in REPORT_CELLS)
    return f"""SELECT s.shift_start AS "TimeStamp",
  {cells}
FROM {source} s LEFT JOIN gains g ON g.shift_start = s.shift_start
GROUP BY s.shift_start, s.batch_ts"""


def report_sql(block_minutes: int = 60, since: str | None = None) -> str:
    return "WITH " + scoring_ctes(block_minutes, since) + "\n" + report_select()


SHIFT_GAIN_REPORT_SQL = report_sql(60)
CUSTOM_BLOCK_REPORT_SQL = report_sql(50)
REPORT_SINCE_CUTOFF_SQL = report_sql(60, since="2025-06-02 08:07:00")

_ALL_CELLS = ", ".join(REPORT_CELLS)

GAIN_PIVOT_SQL = ("WITH " + scoring_ctes(60) + ", rep AS (" + report_select() + ")\n"
                  "SELECT r.* FROM rep r JOIN closed c ON r.\"TimeStamp\" = c.shift_start WHERE c.batch_ts IS NOT NULL")

PLACEHOLDER_UNION_SQL = ("WITH " + schedule_ctes() + "\nSELECT shift_start AS \"TimeStamp\", "
                         + ", ".join(f"CAST(NULL AS DOUBLE) AS {c}" for c in REPORT_CELLS)
                         + " FROM closed WHERE batch_ts IS NULL")

UNIT_GAIN_SQL = ("WITH " + scoring_ctes(60) + "\nSELECT shift_start, unit_id, unit_label, regime, "
                 + _r("gain") + " AS gain FROM gains")

SCORED_ACTIONS_SQL = ("WITH " + scoring_ctes(60) + "\nSELECT g.shift_start, g.unit_id, g.unit_label, a.batch_ts, a.action_ts, "
                      + _r("r.baseline") + " AS baseline, " + _r("r.baseline_limit") + " AS baseline_limit, "
                      "g.regime, g.n_blocks, " + _r("g.gain") + " AS gain\n"
                      "FROM gains g JOIN anchors a USING (shift_start, unit_id) JOIN regimes r USING (shift_start, unit_id)")

UNSCORED_ACTIONS_SQL = ("WITH " + scoring_ctes(60) + "\nSELECT a.shift_start, a.unit_id, a.batch_ts, a.action_ts, "
                        "CASE WHEN EXISTS (SELECT 1 FROM lb WHERE lb.shift_start = a.shift_start AND lb.unit_id = a.unit_id) "
                        "THEN 'no_response' ELSE 'no_baseline' END AS reason\n"
                        "FROM anchors a WHERE NOT EXISTS (SELECT 1 FROM gains g WHERE g.shift_start = a.shift_start "
                        "AND g.unit_id = a.unit_id)")

BASELINE_BUCKETS_SQL = ("WITH " + scoring_ctes(60) + "\nSELECT shift_start, unit_id, bucket_start, "
                        + _r("value_mean") + " AS value_mean, " + _r("hl_mean") + " AS hl_mean, n_rows FROM buckets")

BASELINE_MEAN_SQL = ("WITH " + scoring_ctes(60) + "\nSELECT shift_start, unit_id, " + _r("baseline")
                     + " AS baseline, " + _r("baseline_limit") + " AS baseline_limit, n_buckets FROM base")

REGIME_CLASSIFICATION_SQL = ("WITH " + scoring_ctes(60) + "\nSELECT shift_start, unit_id, " + _r("baseline")
                             + " AS baseline, " + _r("baseline_limit") + " AS baseline_limit, regime FROM regimes")

RESPONSE_BLOCKS_SQL = ("WITH " + scoring_ctes(60) + "\nSELECT shift_start, unit_id, bloque, " + _r("promedio_tph")
                       + " AS promedio_tph, " + _r("promedio_hl") + " AS promedio_hl FROM blocks")

PAIRED_WINDOWS_SQL = ("WITH " + scoring_ctes(60) + "\nSELECT shift_start, unit_id, bloque, " + _r("promedio_tph")
                      + " AS promedio_tph, " + _r("baseline") + " AS baseline, " + _r("baseline_limit")
                      + " AS baseline_limit, regime FROM paired")

BLOCK_GAIN_SQL = ("WITH " + scoring_ctes(60) + "\nSELECT shift_start, unit_id, bloque, "
                  + _r("(promedio_tph - baseline) * 60 / 60.0") + " AS block_gain FROM paired")

LOOKBACK_RANGE_JOIN_SQL = "WITH " + scoring_ctes(60) + "\nSELECT shift_start, unit_id, timestamp, value, hl FROM lb"
LOOKAHEAD_RANGE_JOIN_SQL = "WITH " + scoring_ctes(60) + "\nSELECT shift_start, unit_id, timestamp, value, hl FROM la"

FIRST_ACTION_SQL = ("WITH " + schedule_ctes() + "\nSELECT shift_start, unit_id, batch_ts, action_ts, tag, unit_label "
                    "FROM anchors")
UNIT_LOOKUP_SQL = "WITH " + schedule_ctes() + "\nSELECT * FROM unit_rows"
SHIFT_RECOMMENDATIONS_SQL = "WITH " + schedule_ctes() + "\nSELECT * FROM recs"
CLOSED_SHIFTS_SQL = ("WITH " + schedule_ctes() + "\nSELECT shift_start, shift_start + INTERVAL 4 HOUR AS next_shift_start, "
                     "batch_ts FROM closed")
SHIFT_GAP_FILL_SQL = "WITH " + schedule_ctes() + "\nSELECT shift_start, batch_ts FROM shifts_all"
SHIFT_LAST_BATCH_SQL = "WITH " + schedule_ctes() + "\nSELECT shift_start, batch_ts FROM last_batch"
ISSUED_VS_IMPLEMENTED_SQL = "WITH " + schedule_ctes() + "\nSELECT issued_ts, implemented_ts FROM sched"
ORDERED_SCHEDULE_SQL = ISSUED_VS_IMPLEMENTED_SQL + " ORDER BY issued_ts"
SHIFT_SCHEDULE_SQL = ("WITH " + schedule_ctes() + """
SELECT c.shift_start, c.batch_ts, c.n_issue_times,
  CASE WHEN c.n_issue_times = 0 THEN 'no_issue'
       WHEN c.batch_ts IS NULL THEN 'not_implemented'
       WHEN NOT EXISTS (SELECT 1 FROM recom_implemented r WHERE r.created_at = c.batch_ts
                        AND r.entre_limites IS NOT TRUE) THEN 'nothing_actionable'
       ELSE 'actionable' END AS status
FROM closed c""")

DISTINCT_BATCHES_SQL = """
SELECT DISTINCT 'issued' AS side, created_at AS batch_ts FROM issued WHERE created_at IS NOT NULL
UNION ALL
SELECT DISTINCT 'implemented' AS side, created_at AS batch_ts FROM recom_implemented WHERE created_at IS NOT NULL"""

ISSUED_SINCE_SQL = "SELECT * FROM issued WHERE created_at >= TIMESTAMP '2025-06-02 08:07:00'"

ACTIONABLE_RECOMMENDATIONS_SQL = """
SELECT id, created_at AS batch_ts, updated_at, val_actual, description, n_molino
FROM recom_implemented WHERE entre_limites IS NOT TRUE"""

ORPHAN_IMPLEMENTATIONS_SQL = """
SELECT id, created_at, updated_at, n_molino, entre_limites FROM recom_implemented r
WHERE r.created_at IS NULL OR NOT EXISTS (SELECT 1 FROM issued i WHERE i.created_at = r.created_at)"""

UNKNOWN_UNIT_ACTIONS_SQL = ("WITH " + schedule_ctes() + """
SELECT shift_start, batch_ts, id, n_molino, updated_at FROM recs r
WHERE r.n_molino IS NULL OR NOT EXISTS (SELECT 1 FROM units u WHERE u.unit_id = r.n_molino)""")

CROSS_SHIFT_RESPONSES_SQL = ("WITH " + schedule_ctes() + """
SELECT * FROM (
  SELECT shift_start, unit_id, batch_ts, action_ts,
         action_ts + INTERVAL 60 MINUTE >= shift_start + INTERVAL 4 HOUR AS past_shift_end,
         action_ts < batch_ts AS before_issue
  FROM anchors) WHERE past_shift_end OR before_issue""")

TABLE_SOURCE_SQL = "SELECT tag, timestamp, value FROM input_tags"

TAG_CONFIG_JOIN_SQL = """
SELECT t.tag, t.timestamp, t.value, l.tagll, l.taghl, l.related_equipment
FROM input_tags t JOIN limits_tags l ON t.tag = l.tag"""

HIGH_LIMIT_ALIGNMENT_SQL = """
SELECT t.tag, t.timestamp, t.value, l.related_equipment, h.value AS hl
FROM input_tags t JOIN limits_tags l ON t.tag = l.tag
LEFT JOIN input_tags h ON h.tag = l.taghl AND h.timestamp = t.timestamp"""

LOW_LIMIT_ALIGNMENT_SQL = """
SELECT t.tag, t.timestamp, t.value, l.related_equipment
FROM input_tags t JOIN limits_tags l ON t.tag = l.tag
LEFT JOIN input_tags ll ON ll.tag = l.tagll AND ll.timestamp = t.timestamp"""

THROUGHPUT_GATE_SQL = """
SELECT t.tag, t.timestamp, t.value, l.related_equipment,
  CASE WHEN isnan(t.value) AND l.related_equipment <= 13 THEN t.value
       WHEN l.related_equipment = 13 AND t.value > 700 THEN t.value
       WHEN l.related_equipment BETWEEN 9 AND 12 AND t.value > 160 THEN t.value
       WHEN l.related_equipment < 9 AND t.value > 155 THEN t.value END AS gated_value
FROM input_tags t JOIN limits_tags l ON t.tag = l.tag"""

COMPLETE_READINGS_SQL = "WITH " + VALID_CTE + "\nSELECT tag, timestamp, value, hl, related_equipment FROM valid"

DUPLICATE_READINGS_SQL = """
SELECT tag, timestamp, count(*) AS n_rows,
  count(DISTINCT CASE WHEN isnan(value) THEN 'nan' ELSE CAST(value AS VARCHAR) END) AS n_distinct_values
FROM input_tags WHERE tag IS NOT NULL AND timestamp IS NOT NULL
GROUP BY tag, timestamp HAVING count(*) >= 2"""

SENSOR_READINGS_LOAD_SQL = """
SELECT tag, timestamp, value, CAST(timestamp AS DATE) AS reading_date
FROM input_tags WHERE tag IS NOT NULL AND timestamp IS NOT NULL"""

REPORT_UNPIVOT_SQL = "SELECT * FROM (" + "\nUNION ALL\n".join(
    f"SELECT \"TimeStamp\", '{c[5:]}' AS unit_label, {c[4]} AS regime, {c} AS gain FROM gain_history WHERE {c} IS NOT NULL"
    for c in REPORT_CELLS) + ")"

REPLACE_FROM_CUTOFF_SQL = """
SELECT * FROM gain_history WHERE "TimeStamp" IS NULL OR "TimeStamp" < TIMESTAMP '2025-06-02 08:00:00'"""

DUPLICATE_STORED_SHIFTS_SQL = f"""
SELECT "TimeStamp", count(*) AS n_rows,
  count(DISTINCT ROW({_ALL_CELLS})) AS n_versions
FROM gain_history WHERE "TimeStamp" IS NOT NULL GROUP BY "TimeStamp" HAVING count(*) >= 2"""

APPEND_SINK_SQL = ("WITH " + scoring_ctes(60) + ", rep AS (" + report_select() + ")\n"
                   "SELECT * FROM gain_history UNION ALL SELECT * FROM rep")

INCREMENTAL_REFRESH_SQL = ("WITH " + scoring_ctes(60) + ", rep AS (" + report_select() + ")\n"
                           "SELECT * FROM gain_history WHERE \"TimeStamp\" IS NULL "
                           "OR \"TimeStamp\" < TIMESTAMP '2025-06-02 08:00:00'\n"
                           "UNION ALL SELECT * FROM rep WHERE \"TimeStamp\" >= TIMESTAMP '2025-06-02 08:00:00'")

SCHEDULED_REFRESH_RUN_SQL = ("WITH " + scoring_ctes(60, since="2025-06-02 08:07:00") + ", rep AS ("
                             + report_select() + ")\n"
                             "SELECT * FROM gain_history WHERE \"TimeStamp\" IS NULL "
                             "OR \"TimeStamp\" < TIMESTAMP '2025-06-02 08:07:00'\nUNION ALL SELECT * FROM rep")

STORED_VS_RECOMPUTED_SQL = ("WITH " + scoring_ctes(60) + ", rep AS (" + report_select() + "),\n"
                            "gh AS (SELECT * FROM gain_history WHERE \"TimeStamp\" IS NOT NULL),\n"
                            "s AS (SELECT * FROM gh UNPIVOT INCLUDE NULLS (stored_value FOR cell IN (" + _ALL_CELLS + "))),\n"
                            "f AS (SELECT * FROM rep UNPIVOT INCLUDE NULLS (fresh_value FOR cell IN (" + _ALL_CELLS + ")))\n"
                            "SELECT s.\"TimeStamp\", s.cell, s.stored_value, f.fresh_value FROM s JOIN f "
                            "ON s.\"TimeStamp\" = f.\"TimeStamp\" AND s.cell = f.cell\n"
                            "WHERE (s.stored_value IS NULL) <> (f.fresh_value IS NULL) OR "
                            "abs(s.stored_value - f.fresh_value) > 1e-6 * greatest(1.0, abs(f.fresh_value))")

DAILY_UNIT_GAIN_SQL = ("WITH " + scoring_ctes(60) + "\nSELECT CAST(shift_start AS DATE) AS day, unit_id, unit_label, "
                       + _r("sum(gain)") + " AS total_gain, count(*) AS scored_shifts, "
                       "count(*) FILTER (WHERE regime = 1) AS regime1_shifts FROM gains GROUP BY ALL")

UNIT_GAIN_TOTALS_SQL = ("WITH " + scoring_ctes(60) + "\nSELECT unit_id, regime, unit_label, count(*) AS scored_shifts, "
                        + _r("sum(gain)") + " AS total_gain, " + _r("sum(gain) / count(*)")
                        + " AS mean_gain FROM gains GROUP BY ALL")

GAIN_BY_ACTION_HOUR_SQL = ("WITH " + scoring_ctes(60) + "\nSELECT g.unit_id, hour(a.action_ts) AS action_hour, "
                           "count(*) AS n_scored, " + _r("avg(g.gain)") + " AS mean_gain\n"
                           "FROM gains g JOIN anchors a USING (shift_start, unit_id) GROUP BY ALL")

TOP_SHIFTS_BY_GAIN_SQL = ("WITH " + scoring_ctes(60) + """,
tot AS (SELECT c.shift_start, coalesce(sum(g.gain), 0.0) AS total FROM closed c LEFT JOIN gains g USING (shift_start)
        WHERE c.batch_ts IS NOT NULL GROUP BY c.shift_start)
SELECT shift_start AS "TimeStamp", """ + _r("total") + """ AS total_gain,
       CAST(row_number() OVER (ORDER BY total DESC, shift_start) AS INTEGER) AS rank FROM tot QUALIFY rank <= 10""")

NEAR_BOUNDARY_REGIMES_SQL = ("WITH " + scoring_ctes(60) + "\nSELECT shift_start, unit_id, " + _r("baseline")
                             + " AS baseline, " + _r("baseline_limit") + " AS baseline_limit, "
                             + _r("baseline / baseline_limit") + " AS ratio, regime FROM regimes "
                             "WHERE abs(baseline - 0.9 * baseline_limit) <= 0.01 * abs(baseline_limit)")

BLOCK_SIZE_SENSITIVITY_SQL = ("WITH " + scoring_ctes(60) + """,
la_b AS (SELECT shift_start, unit_id, timestamp, value,
                date_trunc('day', min(timestamp) OVER (PARTITION BY shift_start, unit_id)) AS o FROM la),
blk AS (SELECT B, shift_start, unit_id, (epoch_us(timestamp) - epoch_us(o)) // (CAST(60000000 AS BIGINT) * B) AS k, avg(value) AS tph
        FROM la_b, (SELECT unnest([15, 30, 60]) AS B) GROUP BY ALL),
g AS (SELECT k.B, k.unit_id, sum((k.tph - r.baseline) * k.B / 60.0) AS gain
      FROM blk k JOIN regimes r USING (shift_start, unit_id) GROUP BY ALL)
SELECT unit_id, """ + _r("sum(gain) FILTER (WHERE B = 15)") + " AS total_b15, "
                              + _r("sum(gain) FILTER (WHERE B = 30)") + " AS total_b30, "
                              + _r("sum(gain) FILTER (WHERE B = 60)") + " AS total_b60 FROM g GROUP BY unit_id")

READING_COVERAGE_SQL = ("WITH " + VALID_CTE + """,
tp AS (SELECT u.unit_id, u.tag, date_trunc('hour', t.timestamp) AS hour_start, count(*) AS n_readings
       FROM units u JOIN input_tags t ON t.tag = u.tag WHERE t.timestamp IS NOT NULL GROUP BY ALL),
vv AS (SELECT tag, date_trunc('hour', timestamp) AS hour_start, count(*) AS n_valid, avg(value) AS mean_valid
       FROM valid GROUP BY ALL)
SELECT tp.unit_id, tp.hour_start, tp.n_readings, coalesce(vv.n_valid, 0) AS n_valid, """
                        + _r("vv.mean_valid") + """ AS mean_valid
FROM tp LEFT JOIN vv ON tp.tag = vv.tag AND tp.hour_start = vv.hour_start""")

GATED_OUT_SHARE_SQL = """
WITH g AS (
  SELECT u.unit_id, CAST(t.timestamp AS DATE) AS day,
    CASE WHEN isnan(t.value) AND l.related_equipment <= 13 THEN false
         WHEN l.related_equipment = 13 AND t.value > 700 THEN false
         WHEN l.related_equipment BETWEEN 9 AND 12 AND t.value > 160 THEN false
         WHEN l.related_equipment < 9 AND t.value > 155 THEN false ELSE true END AS out
  FROM units u JOIN input_tags t ON t.tag = u.tag JOIN limits_tags l ON l.tag = t.tag
  WHERE t.timestamp IS NOT NULL)
SELECT unit_id, day, count(*) AS n_rows, count(*) FILTER (WHERE out) AS n_gated_out,
  """ + _r("count(*) FILTER (WHERE out) / count(*)") + """ AS share
FROM g GROUP BY ALL"""

MISSING_LIMIT_READINGS_SQL = """
SELECT u.unit_id, CAST(t.timestamp AS DATE) AS day, count(*) AS n_readings,
  count(*) FILTER (WHERE NOT EXISTS (
    SELECT 1 FROM limits_tags l JOIN input_tags h ON h.tag = l.taghl
    WHERE l.tag = t.tag AND h.timestamp = t.timestamp)) AS n_unmatched
FROM units u JOIN input_tags t ON t.tag = u.tag WHERE t.timestamp IS NOT NULL GROUP BY ALL"""

LIMIT_CONFIG_AUDIT_SQL = """
SELECT l.tag, count(*) AS n_rows, any_value(u.unit_id) AS unit_id,
  coalesce(bool_or(u.unit_id IS NOT NULL AND (l.related_equipment IS NULL OR l.related_equipment <> u.unit_id)), false)
    AS equipment_mismatch,
  coalesce(bool_or(l.related_equipment IS NULL OR l.related_equipment > 13), false) AS no_threshold,
  coalesce(bool_or(l.taghl IS NULL), false) AS no_high_limit,
  coalesce(bool_or(l.taghl IS NOT NULL AND NOT EXISTS (SELECT 1 FROM input_tags t WHERE t.tag = l.taghl)), false)
    AS hl_without_readings
FROM limits_tags l LEFT JOIN units u ON u.tag = l.tag
WHERE l.tag IS NOT NULL GROUP BY l.tag"""

BATCH_IMPLEMENTATION_SUMMARY_SQL = """
WITH i AS (SELECT created_at AS batch_ts, count(DISTINCT rec_id) AS issued_rows,
                  count(DISTINCT n_molino) AS units_advised
           FROM issued WHERE created_at IS NOT NULL GROUP BY created_at),
r AS (SELECT created_at AS batch_ts, count(*) AS implemented_rows,
             count(*) FILTER (WHERE entre_limites IS NOT TRUE) AS actionable_rows,
             count(DISTINCT n_molino) FILTER (WHERE entre_limites IS NOT TRUE) AS units_acted
      FROM recom_implemented GROUP BY created_at)
SELECT i.batch_ts, i.issued_rows, i.units_advised, coalesce(r.implemented_rows, 0) AS implemented_rows,
  coalesce(r.actionable_rows, 0) AS actionable_rows, coalesce(r.units_acted, 0) AS units_acted
FROM i LEFT JOIN r ON i.batch_ts = r.batch_ts"""

ACTION_LATENCY_SQL = """
WITH x AS (
  SELECT r.n_molino AS unit_id, r.updated_at,
    (epoch_us(r.updated_at) - epoch_us(r.created_at)) / 60000000.0 AS latency
  FROM recom_implemented r JOIN units u ON u.unit_id = r.n_molino
  WHERE r.created_at IN (SELECT created_at FROM issued WHERE created_at IS NOT NULL))
SELECT unit_id, count(*) AS n_rows, count(*) FILTER (WHERE updated_at IS NULL) AS n_no_action,
  """ + _r("min(latency)") + " AS min_minutes, " + _r("median(latency)") + " AS median_minutes, " + _r("max(latency)") + """ AS max_minutes
FROM x GROUP BY unit_id"""

REGIME_TRANSITIONS_SQL = ("WITH " + scoring_ctes(60) + """,
seq AS (SELECT unit_id, unit_label, regime,
               lag(regime) OVER (PARTITION BY unit_id ORDER BY shift_start) AS prev FROM gains)
SELECT unit_id, unit_label, count(*) AS n_scored,
  count(*) FILTER (WHERE prev IS NOT NULL AND prev <> regime) AS n_transitions,
  """ + _r("CASE WHEN count(*) > 1 THEN (count(*) FILTER (WHERE prev IS NOT NULL AND prev <> regime)) / (count(*) - 1) END")
                          + " AS transition_share\nFROM seq GROUP BY unit_id, unit_label")

BATCH_RESPONSE_COVERAGE_SQL = ("WITH " + scoring_ctes(60) + """
SELECT c.shift_start, c.batch_ts,
  (SELECT count(DISTINCT i.n_molino) FROM issued i JOIN units u ON u.unit_id = i.n_molino
    WHERE i.created_at = c.batch_ts) AS units_advised,
  (SELECT count(*) FROM anchors a WHERE a.shift_start = c.shift_start) AS units_acted,
  (SELECT count(*) FROM gains g WHERE g.shift_start = c.shift_start) AS units_scored
FROM closed c WHERE c.batch_ts IS NOT NULL""")

UNIT_UPTAKE_BY_VARIABLE_SQL = """
WITH advice AS (SELECT DISTINCT rec_id, n_molino, variable FROM issued),
marked AS (SELECT a.*, EXISTS (SELECT 1 FROM advice_links l JOIN recom_implemented r ON r.id = l.log_id
                               WHERE l.rec_id = a.rec_id AND r.entre_limites IS NOT TRUE) AS acted FROM advice a)
SELECT u.unit_id, u.unit_label, m.variable, count(*) AS n_issued, count(*) FILTER (WHERE m.acted) AS n_acted,
  count(*) FILTER (WHERE m.acted) / count(*) AS share
FROM marked m JOIN units u ON u.unit_id = m.n_molino GROUP BY u.unit_id, u.unit_label, m.variable"""

RECOMMENDATION_OUTCOMES_SQL = """
WITH anchors AS (
  SELECT r.created_at AS shift_start, u.unit_id, r.created_at AS batch_ts, min(r.updated_at) AS action_ts, u.tag, u.unit_label
  FROM recom_implemented r JOIN units u ON r.n_molino = u.unit_id
  WHERE r.entre_limites IS NOT TRUE AND r.updated_at IS NOT NULL AND r.created_at IS NOT NULL GROUP BY ALL),""" \
    + VALID_CTE + "," + window_ctes() + """,
actions AS (SELECT DISTINCT l.rec_id, r.id, r.updated_at, r.val_actual
            FROM advice_links l JOIN recom_implemented r ON r.id = l.log_id WHERE r.entre_limites IS NOT TRUE),
ranked AS (SELECT *, row_number() OVER (PARTITION BY rec_id ORDER BY updated_at NULLS LAST, id) AS k,
                  count(*) OVER (PARTITION BY rec_id) AS n FROM actions)
SELECT i.rec_id, i.created_at, i.n_molino, i.variable, i.val_recommended, coalesce(a.n, 0) AS n_actions,
  a.updated_at AS action_ts, CASE WHEN a.updated_at IS NOT NULL THEN a.val_actual END AS applied_value,
  CASE WHEN a.n > 0 THEN g.regime END AS regime, CASE WHEN a.n > 0 THEN g.gain END AS gain
FROM (SELECT DISTINCT rec_id, created_at, n_molino, variable, val_recommended FROM issued) i
LEFT JOIN ranked a ON a.rec_id = i.rec_id AND a.k = 1
LEFT JOIN gains g ON g.shift_start = i.created_at AND g.unit_id = i.n_molino"""

GAIN_BY_ACTION_MIX_SQL = "WITH outcomes AS (" + RECOMMENDATION_OUTCOMES_SQL + """),
cases AS (SELECT created_at, n_molino, any_value(regime) AS regime, any_value(gain) AS gain,
                 coalesce(list_sort(list(DISTINCT variable) FILTER (WHERE variable IS NOT NULL)), []) AS mix
          FROM outcomes WHERE gain IS NOT NULL GROUP BY created_at, n_molino)
SELECT regime, mix, count(*) AS n_cases, median(gain) AS median_gain,
  count(*) FILTER (WHERE gain > 1e-6) / count(*) AS share_positive
FROM cases GROUP BY regime, mix"""

UNIT_STOPPAGES_SQL = "WITH " + scoring_ctes() + f""",
instants AS (SELECT u.unit_id, t.timestamp AS ts, bool_or({GATE}) AS running
             FROM input_tags t JOIN limits_tags l ON l.tag = t.tag JOIN units u ON u.tag = t.tag
             WHERE t.timestamp IS NOT NULL AND l.related_equipment <= 13 AND NOT isnan(t.value) AND t.value >= 0
             GROUP BY u.unit_id, t.timestamp),
counted AS (SELECT *, count(*) FILTER (WHERE running) OVER (PARTITION BY unit_id ORDER BY ts) AS k FROM instants),
stops AS (SELECT unit_id, k, min(ts) AS start_ts, max(ts) AS last_ts, count(*) AS n_instants
          FROM counted WHERE NOT running GROUP BY unit_id, k),
hits AS (SELECT c.unit_id, c.k, count(DISTINCT a.shift_start) AS n
         FROM gains g JOIN anchors a USING (shift_start, unit_id)
         JOIN counted c ON c.unit_id = a.unit_id AND c.ts BETWEEN a.action_ts AND a.action_ts + INTERVAL 60 MINUTE
         WHERE NOT c.running GROUP BY c.unit_id, c.k)
SELECT s.unit_id, s.start_ts, s.last_ts, r.ts AS restart_ts, (epoch_us(r.ts) - epoch_us(s.start_ts)) / 6e7 AS minutes,
  s.n_instants, coalesce(h.n, 0) AS n_responses
FROM stops s LEFT JOIN counted r ON r.unit_id = s.unit_id AND r.running AND r.k = s.k + 1
LEFT JOIN hits h ON h.unit_id = s.unit_id AND h.k = s.k"""

FAULT_DISTORTED_GAINS_SQL = ("WITH " + scoring_ctes() + ", valid_clean AS (SELECT * FROM valid WHERE value <= 2 * hl),"
                             + window_ctes(x="_clean") + """,
faults AS (SELECT shift_start, unit_id, count(*) AS n_suspect
           FROM (SELECT * FROM lb UNION ALL SELECT * FROM la) WHERE value > 2 * hl GROUP BY shift_start, unit_id)
SELECT g.shift_start, g.unit_id, f.n_suspect, g.regime, g.gain, c.regime AS clean_regime, c.gain AS clean_gain
FROM gains g JOIN faults f USING (shift_start, unit_id) LEFT JOIN gains_clean c USING (shift_start, unit_id)""")

CONTROL_ADJUSTED_GAIN_SQL = ("WITH " + schedule_ctes().replace("anchors AS (", "acted AS (") + """,
controls AS (
  SELECT s.shift_start, u.unit_id, s.batch_ts, s.action_ts, u.tag, u.unit_label
  FROM (SELECT shift_start, batch_ts, min(action_ts) AS action_ts FROM acted GROUP BY shift_start, batch_ts) s, units u
  WHERE NOT EXISTS (SELECT 1 FROM recom_implemented r WHERE r.created_at = s.batch_ts AND r.n_molino = u.unit_id)),
anchors AS (SELECT * FROM acted UNION ALL SELECT * FROM controls),""" + VALID_CTE + "," + window_ctes() + """,
scores AS (SELECT g.unit_id, g.unit_label, g.gain, a.unit_id IS NOT NULL AS acted
           FROM gains g LEFT JOIN acted a ON a.shift_start = g.shift_start AND a.unit_id = g.unit_id),
pairs AS (SELECT x.unit_id, avg(CASE WHEN round(x.gain, 6) > round(y.gain, 6) THEN 1.0
                                     WHEN round(x.gain, 6) = round(y.gain, 6) THEN 0.5 ELSE 0.0 END) AS p_above
          FROM scores x JOIN scores y ON x.unit_id = y.unit_id AND x.acted AND NOT y.acted GROUP BY x.unit_id)
SELECT unit_id, unit_label, count(*) FILTER (WHERE acted) AS n_acted, count(*) FILTER (WHERE NOT acted) AS n_control,
       median(gain) FILTER (WHERE acted) AS acted_gain, median(gain) FILTER (WHERE NOT acted) AS control_gain,
       median(gain) FILTER (WHERE acted) - median(gain) FILTER (WHERE NOT acted) AS effect, any_value(p_above) AS p_above
FROM scores LEFT JOIN pairs USING (unit_id) GROUP BY unit_id, unit_label""")

LIMIT_ASOF_RECOVERY_SQL = ("WITH " + scoring_ctes() + f""",
limit_samples AS (SELECT tag AS taghl, timestamp, max(value) AS hl FROM input_tags
                  WHERE timestamp IS NOT NULL AND value IS NOT NULL AND NOT isnan(value) GROUP BY tag, timestamp),
unlimited AS (
  SELECT t.tag, t.timestamp, t.value, l.taghl
  FROM input_tags t
  JOIN limits_tags l ON t.tag = l.tag
  LEFT JOIN input_tags h ON h.tag = l.taghl AND h.timestamp = t.timestamp
  LEFT JOIN input_tags ll ON ll.tag = l.tagll AND ll.timestamp = t.timestamp
  WHERE t.timestamp IS NOT NULL AND t.value IS NOT NULL AND NOT isnan(t.value) AND ({GATE})
    AND (h.value IS NULL OR isnan(h.value))),
recovered AS (SELECT u.tag, u.timestamp, u.value, s.hl FROM unlimited u
              ASOF JOIN limit_samples s ON s.taghl = u.taghl AND s.timestamp <= u.timestamp),
valid_more AS (SELECT tag, timestamp, value, hl FROM valid UNION ALL SELECT * FROM recovered),"""
                           + window_ctes(x="_more") + """,
counted AS (SELECT a.shift_start, a.unit_id,
                   sum((r.timestamp BETWEEN a.batch_ts - INTERVAL 60 MINUTE AND a.batch_ts)::BIGINT
                       + (r.timestamp BETWEEN a.action_ts AND a.action_ts + INTERVAL 60 MINUTE)::BIGINT)::BIGINT AS n_recovered
            FROM anchors a JOIN recovered r ON r.tag = a.tag GROUP BY a.shift_start, a.unit_id)
SELECT c.shift_start, c.unit_id, c.n_recovered, g.regime, g.gain, m.regime AS new_regime, m.gain AS new_gain
FROM counted c LEFT JOIN gains g USING (shift_start, unit_id) LEFT JOIN gains_more m USING (shift_start, unit_id)
WHERE c.n_recovered > 0""")

DAILY_LEVELS_SQL = "WITH " + VALID_CTE + """
SELECT unit_id, CAST(timestamp AS DATE) AS day, median(value) AS level
FROM valid JOIN units USING (tag) GROUP BY ALL"""

UNIT_OF_MEASURE_AUDIT_SQL = "WITH " + scoring_ctes(60) + """,
limit_tags AS (
  SELECT tag, limit_tag, bool_or(high) AS is_high
  FROM (SELECT tag, taghl AS limit_tag, true AS high FROM limits_tags UNION ALL SELECT tag, tagll, false FROM limits_tags)
  WHERE limit_tag IS NOT NULL GROUP BY ALL),
pairs AS (
  SELECT u.unit_id, l.limit_tag, l.is_high, t.uom, h.uom AS limit_uom,
    CASE WHEN t.quantity = h.quantity AND isfinite(t.to_base) AND isfinite(h.to_base) AND t.to_base > 0 AND h.to_base > 0
         THEN h.to_base / t.to_base END AS factor
  FROM units u JOIN limit_tags l USING (tag) LEFT JOIN tag_registry t ON t.tag = u.tag LEFT JOIN tag_registry h ON h.tag = l.limit_tag),
scores AS (
  SELECT g.unit_id, r.baseline, r.baseline_limit, r.regime FROM gains g JOIN regimes r USING (shift_start, unit_id))
SELECT unit_id, limit_tag, is_high, uom, limit_uom, factor, coalesce(abs(factor - 1) <= 1e-9, false) AS comparable,
  (SELECT count(*) FROM scores s WHERE s.unit_id = p.unit_id) AS n_scored,
  CASE WHEN is_high AND factor IS NOT NULL THEN (
    SELECT count(*) FROM scores s WHERE s.unit_id = p.unit_id
      AND s.regime <> CASE WHEN s.baseline >= 0.9 * s.baseline_limit * p.factor THEN 1 ELSE 2 END) END AS n_regime_changed
FROM pairs p"""
