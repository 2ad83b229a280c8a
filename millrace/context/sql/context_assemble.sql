-- uses: valid_questions, context_retrieve
SELECT question_id, question,
    coalesce(
        string_agg('SOURCE ' || path || ' (' || kind || E'):\n' || content, E'\n\n' ORDER BY hit_rank), ''
    ) AS context,
    coalesce(list(path ORDER BY hit_rank) FILTER (hit_rank > 0), []) AS source_paths,
    coalesce(list(kind ORDER BY hit_rank) FILTER (hit_rank > 0), []) AS source_kinds,
    coalesce(list(distance ORDER BY hit_rank) FILTER (hit_rank > 0), []) AS source_distances
FROM valid_questions LEFT JOIN context_retrieve USING (question_id)
GROUP BY question_id, question
