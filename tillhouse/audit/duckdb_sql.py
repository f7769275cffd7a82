"""Independent DuckDB reference SQL for the audit log queries, used by the tests."""

AUDIT_LOG = """
SELECT (SELECT coalesce(max(log_id), 0) FROM load_logs) + row_number() OVER (ORDER BY call_id)
           AS log_id,
       upper(log_type) AS log_type, coalesce(log_msg, 'empty') AS log_msg,
       lower(log_location) AS log_location, upper(log_type) = 'ERROR' AS is_error
FROM log_calls WHERE upper(log_type) IN ('INFO', 'ERROR') AND log_location IS NOT NULL
"""

_RUN_ENTRIES_SQL = """
SELECT *, max(log_id) FILTER (log_msg LIKE 'Start %')
              OVER (PARTITION BY log_location, log_user ORDER BY log_id) AS start_id
FROM load_logs
"""

AUDIT_RUN_DURATIONS = f"""
WITH members AS ({_RUN_ENTRIES_SQL}), runs AS (
    SELECT m.start_id, s.log_location, s.log_user, s.log_msg[7:] AS job,
           s.log_timestamp AS started_at,
           arg_min(m.log_timestamp, m.log_id) FILTER (m.log_msg = 'End ' || s.log_msg[7:])
               AS ended_at,
           arg_min(m.log_msg, m.log_id)
               FILTER (regexp_full_match(m.log_msg, '[0-9]{{1,18}} rows inserted')) AS counted,
           count(*) FILTER (m.log_type = 'ERROR') AS error_count
    FROM members AS m JOIN load_logs AS s ON s.log_id = m.start_id GROUP BY ALL
)
SELECT start_id, log_location, log_user, job, started_at, ended_at,
       epoch_us(ended_at) - epoch_us(started_at) AS duration_us,
       split_part(counted, ' ', 1)::BIGINT AS rows_inserted, error_count
FROM runs
"""

AUDIT_JOB_SUMMARY = f"""
SELECT strftime(started_at, '%Y%m') AS period, job, count(*) AS runs,
       count(ended_at) AS finished_runs, count(*) FILTER (error_count > 0) AS runs_with_errors,
       max(duration_us) AS longest_us, min(rows_inserted) AS fewest_rows,
       max(rows_inserted) AS most_rows
FROM ({AUDIT_RUN_DURATIONS}) GROUP BY ALL
"""

AUDIT_RUN_OVERLAP = f"""
WITH runs AS (
    SELECT started_at, greatest(coalesce(ended_at, max(log_timestamp)), started_at) AS until
    FROM ({AUDIT_RUN_DURATIONS}) JOIN ({_RUN_ENTRIES_SQL}) USING (start_id)
    GROUP BY start_id, started_at, ended_at
), moments AS (
    SELECT started_at AS moment FROM runs
    UNION SELECT unnest(generate_series(started_at::DATE + 1, until, INTERVAL 1 DAY)) FROM runs
), counted AS (
    SELECT moment, count(*) AS under_way, count(*) FILTER (started_at = moment) AS started
    FROM moments JOIN runs ON moment BETWEEN started_at AND until GROUP BY ALL
)
SELECT moment::DATE AS run_date, sum(started)::BIGINT AS started_runs,
       max(under_way) AS most_at_once
FROM counted GROUP BY ALL
"""

AUDIT_STALE_SPELLS = """
WITH entries AS (
    SELECT log_msg LIKE 'End %' AS is_end, if(is_end, log_msg[5:], log_msg[7:]) AS job,
           log_timestamp::DATE AS day
    FROM load_logs WHERE log_msg LIKE 'End %' OR log_msg LIKE 'Start %'
), jobs AS (
    SELECT job, min(day) AS first_day, (SELECT max(log_timestamp)::DATE FROM load_logs) AS final_day
    FROM entries GROUP BY job
), stale AS (
    SELECT *, day - (row_number() OVER (PARTITION BY job ORDER BY day))::INTEGER AS spell
    FROM (
        SELECT *, unnest(generate_series(first_day, final_day, INTERVAL 1 DAY))::DATE AS day
        FROM jobs
    ) ANTI JOIN (FROM entries WHERE is_end) USING (job, day)
)
SELECT job, min(day) AS gap_start, max(day) AS gap_end, count(*)::INTEGER AS gap_days,
       bool_or(day = final_day) AS is_open
FROM stale GROUP BY job, spell
"""
