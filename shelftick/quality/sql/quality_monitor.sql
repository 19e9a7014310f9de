SELECT report_id, source, quality_score, total_records, critical_issues, error_issues, generated_at,
       quality_score < 90 AS alert,
       CASE WHEN min(quality_score) OVER () < 90 THEN 'issues_found' ELSE 'within_range' END
           AS outcome
FROM (
    SELECT *
    FROM quality_log
    WHERE generated_at > TIMESTAMP '2025-10-30' AND generated_at <= TIMESTAMP '2025-10-31'
    ORDER BY generated_at DESC, report_id DESC
    LIMIT 10
)
