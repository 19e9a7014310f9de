-- uses: worded_issues
SELECT source, row_id, field, rule, message FROM worded_issues
