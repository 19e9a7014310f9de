WITH seen AS (
    SELECT check_time, quality_score
    FROM generate_series(TIMESTAMP '2025-07-23', TIMESTAMP '2025-10-31', INTERVAL 5 MINUTE)
         AS checks (check_time)
    LEFT JOIN quality_log
           ON generated_at > check_time - INTERVAL 24 HOUR AND generated_at <= check_time
    QUALIFY row_number() OVER (
        PARTITION BY check_time ORDER BY generated_at DESC, report_id DESC) <= 10
)
SELECT check_time, count(quality_score)::INTEGER AS reports_checked,
       (count(*) FILTER (quality_score < 90))::INTEGER AS alert_count,
       min(quality_score) AS lowest_score,
       CASE WHEN reports_checked = 0 THEN 'no_metrics'
            WHEN alert_count > 0 THEN 'issues_found'
            ELSE 'within_range' END AS outcome
FROM seen
GROUP BY check_time
