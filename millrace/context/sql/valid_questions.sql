SELECT *, coalesce(max_sources, 6) AS k FROM questions WHERE length(question) BETWEEN 3 AND 2000 AND k BETWEEN 1 AND 12
