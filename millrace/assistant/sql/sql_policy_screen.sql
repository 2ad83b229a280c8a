-- uses: screened_statements
SELECT request_id, reason IS NULL AS accepted, reason, CASE WHEN reason IS NULL THEN limited END AS safe_sql
FROM (SELECT *, if(length(statement) BETWEEN 6 AND 10000, broken_rule, 'length') AS reason FROM screened_statements)
WHERE endpoint = 'sql'
