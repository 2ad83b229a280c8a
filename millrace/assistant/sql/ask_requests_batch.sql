-- uses: model_reply_routing, context_assemble
SELECT request_id, if(question IS NULL, 'invalid_question', route) AS route,
    if(question IS NULL, NULL, answer) AS answer, if(question IS NULL, NULL, safe_sql) AS safe_sql, source_paths
FROM model_reply_routing JOIN assistant_requests USING (request_id) LEFT JOIN context_assemble USING (question_id)
