SELECT count(*) AS reports_count, avg(quality_score) AS average_quality_score,
       sum(total_records)::BIGINT AS total_records_processed,
       sum(valid_records)::BIGINT AS total_valid_records,
       coalesce(sum(critical_issues), 0)::BIGINT AS critical_issues,
       coalesce(sum(error_issues), 0)::BIGINT AS error_issues,
       coalesce(sum(warning_issues), 0)::BIGINT AS warning_issues,
       coalesce(sum(info_issues), 0)::BIGINT AS info_issues,
       max(generated_at) AS last_updated
FROM (SELECT * FROM quality_log ORDER BY generated_at DESC, report_id DESC LIMIT 10)
HAVING count(*) > 0
