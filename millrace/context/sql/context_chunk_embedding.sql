-- uses: context_chunking
WITH components AS (
    SELECT path, chunk_index, unnest(embedding)::DOUBLE AS value, unnest(range(32)) AS dimension
    FROM (SELECT path, chunk_index, lower(unnest(regexp_extract_all(content, '[A-Za-z]+'))) AS word
        FROM context_chunking)
    JOIN word_vectors USING (word)
    WHERE len(embedding) = 32 AND len([x FOR x IN embedding IF isfinite(x)]) = 32
), means AS (
    SELECT path, chunk_index, max(words) AS words, list(mean ORDER BY dimension) AS embedding
    FROM (SELECT path, chunk_index, dimension, count(*) AS words, avg(value) AS mean FROM components GROUP BY ALL)
    GROUP BY ALL
)
SELECT path, chunk_index, coalesce(words, 0) AS known_words, coalesce(embedding, repeat([0.0::DOUBLE], 32)) AS embedding
FROM context_chunking LEFT JOIN means USING (path, chunk_index)
