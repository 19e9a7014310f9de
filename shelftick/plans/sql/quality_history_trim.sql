SELECT *
FROM quality_log
QUALIFY row_number() OVER (PARTITION BY source ORDER BY generated_at DESC, report_id DESC) <= 100
