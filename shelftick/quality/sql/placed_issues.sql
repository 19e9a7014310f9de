-- Every issue with its place among those of its batch and severity.
-- uses: worded_issues
SELECT *,
       (row_number() OVER (PARTITION BY source, partition_date, severity
                           ORDER BY row_id, field_no, rule != 'string_length'))::INTEGER AS position,
       count(*) OVER (PARTITION BY source, partition_date, severity) AS issue_count
FROM worded_issues
