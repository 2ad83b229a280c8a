-- uses: file_texts
WITH RECURSIVE direct AS (
    SELECT DISTINCT regexp_extract(mention, '[''"](\w+)', 1) AS upstream_model, downstream_model
    FROM (
        SELECT regexp_extract(path, '([^/]*)\.sql$', 1) AS downstream_model,
            unnest(regexp_extract_all(text, '\{\{ *ref\( *(''\w+''|"\w+") *\) *\}\}')) AS mention
        FROM file_texts
        WHERE path LIKE 'dbt/models/%.sql'
    )
), chains (upstream_model, downstream_model, hops) USING KEY (upstream_model, downstream_model) AS (
    SELECT upstream_model, downstream_model, 1 FROM direct
    UNION ALL
    SELECT DISTINCT c.upstream_model, d.downstream_model, c.hops + 1
    FROM chains c
    JOIN direct d ON d.upstream_model = c.downstream_model
    ANTI JOIN recurring.chains known ON known.upstream_model = c.upstream_model
        AND known.downstream_model = d.downstream_model
)
SELECT * FROM chains WHERE upstream_model <> downstream_model
