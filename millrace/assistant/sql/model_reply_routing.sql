-- uses: screened_statements
SELECT request_id,
    CASE
        WHEN reply IS NULL THEN 'error'
        WHEN coalesce((reply -> 'sql')::VARCHAR, 'null')
            IN ('null', 'false', '0', '0.0', '""', '[]', '{}') THEN 'direct'
        WHEN json_type(reply, 'sql') = 'VARCHAR' AND broken_rule IS NULL THEN 'sql'
        ELSE 'rejected'
    END AS route,
    CASE WHEN route = 'direct' THEN
        if(json_type(reply, 'answer') = 'VARCHAR', reply ->> 'answer', 'No answer was produced.')
    END AS answer,
    CASE WHEN route = 'sql' THEN limited END AS safe_sql,
    CASE WHEN route = 'rejected' THEN if(json_type(reply, 'sql') = 'VARCHAR', broken_rule, 'not_select') END AS reason
FROM screened_statements
WHERE endpoint = 'ask'
