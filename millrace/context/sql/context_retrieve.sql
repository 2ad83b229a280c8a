-- uses: valid_questions
WITH asked AS MATERIALIZED (
    FROM valid_questions
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
        AND len([x FOR x IN embedding IF x <> 0]) > 0
), stored AS MATERIALIZED (
    FROM stored_chunks
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
        AND len([x FOR x IN embedding IF x <> 0]) > 0
), pairs AS (
    SELECT question_id, k, chunk_id,
        abs(round(1 - list_cosine_similarity(asked.embedding::DOUBLE[], stored.embedding::DOUBLE[]), 9)) AS distance
    FROM asked, stored
), hits AS (
    SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY distance, chunk_id)::INTEGER AS hit_rank
    FROM pairs
    QUALIFY hit_rank <= k
)
SELECT question_id, hit_rank, chunk_id, path, kind, content, distance FROM hits JOIN stored USING (chunk_id)
