-- uses: valid_questions, context_chunk_embedding
WITH components AS (
    SELECT question_id, k, unnest(embedding)::DOUBLE AS value, unnest(range(32)) AS dimension
    FROM (SELECT question_id, k, lower(unnest(regexp_extract_all(question, '[A-Za-z]+'))) AS word FROM valid_questions)
    JOIN word_vectors USING (word)
    WHERE len(embedding) = 32 AND len([x FOR x IN embedding IF isfinite(x)]) = 32
), asked AS (
    SELECT question_id, k, list(mean ORDER BY dimension) AS direction
    FROM (SELECT question_id, k, dimension, avg(value) AS mean FROM components GROUP BY ALL)
    GROUP BY ALL
    HAVING bool_or(mean <> 0)
), pairs AS (
    SELECT question_id, k, path, chunk_index,
        abs(round(1 - list_cosine_similarity(direction, embedding), 9)) AS distance
    FROM asked, (FROM context_chunk_embedding WHERE len([x FOR x IN embedding IF x <> 0]) > 0)
)
SELECT question_id,
    row_number() OVER (PARTITION BY question_id ORDER BY distance, path, chunk_index)::INTEGER AS hit_rank,
    path, chunk_index, distance
FROM pairs
QUALIFY hit_rank <= k
