-- uses: batch_scores, placed_issues
WITH sections AS (
    SELECT source, partition_date, severity,
           format(E'\n\n{} ({}):', upper(severity), issue_count)
           || string_agg(E'\n  - ' || field || ': ' || message, '' ORDER BY position)
           || CASE WHEN issue_count > 10 THEN format(E'\n  ... and {} more', issue_count - 10)
                   ELSE '' END AS section
    FROM placed_issues
    WHERE position <= 10
    GROUP BY source, partition_date, severity, issue_count
),
bodies AS (
    SELECT source, partition_date,
           E'\n\nValidation Issues:\n' || repeat('-', 30) || string_agg(
               section, '' ORDER BY list_position(['info', 'warning', 'error', 'critical'], severity)
           ) AS body
    FROM sections
    GROUP BY source, partition_date
),
scores AS (
    SELECT *, 1000 * valid_records // total_records AS cut,
           2 * (1000 * valid_records % total_records) AS twice_rest,
           cut + (twice_rest > total_records OR twice_rest = total_records AND cut % 2 = 1)::INTEGER
               AS tenths
    FROM batch_scores
)
SELECT source, partition_date,
       concat_ws(E'\n',
                 'Data Quality Report - ' || source,
                 repeat('=', 50),
                 'Generated: 2025-10-31 00:00:00',
                 format('Quality Score: {}.{}%', tenths // 10, tenths % 10),
                 'Total Records: ' || total_records,
                 'Valid Records: ' || valid_records,
                 'Invalid Records: ' || (total_records - valid_records))
       || coalesce(body, '') AS report
FROM scores LEFT JOIN bodies USING (source, partition_date)
