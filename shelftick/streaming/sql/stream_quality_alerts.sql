-- uses: all_issues
WITH received AS (
    SELECT 'product_data' AS source, record_id AS row_id, collected_at, created_at FROM raw_products
    UNION ALL
    SELECT 'stock_data', quote_id, collected_at, created_at FROM raw_stock_data
),
serious AS (
    SELECT source, row_id, count(DISTINCT field) FILTER (severity = 'critical') AS criticals,
           count(DISTINCT field) FILTER (severity = 'error') AS errors
    FROM all_issues
    WHERE severity IN ('critical', 'error')
    GROUP BY source, row_id
)
SELECT source, coalesce(collected_at, created_at)::DATE::TIMESTAMP AS window_start,
       count(*) AS total_records, 100 * count(*) FILTER (errors IS NULL) / count(*) AS quality_score,
       sum(criticals)::BIGINT AS critical_issues, sum(errors)::BIGINT AS error_issues
FROM received LEFT JOIN serious USING (source, row_id)
GROUP BY 1, 2
HAVING quality_score < 90
