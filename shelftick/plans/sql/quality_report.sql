-- uses: batch_scores, all_issues
SELECT source, partition_date, total_records, valid_records,
       total_records - valid_records AS invalid_records, quality_score,
       count(*) FILTER (severity = 'critical') AS critical_issues,
       count(*) FILTER (severity = 'error') AS error_issues,
       count(*) FILTER (severity = 'warning') AS warning_issues,
       count(*) FILTER (severity = 'info') AS info_issues,
       100 * valid_records < 95 * total_records AS below_threshold
FROM batch_scores LEFT JOIN all_issues USING (source, partition_date)
GROUP BY source, partition_date, total_records, valid_records, quality_score
