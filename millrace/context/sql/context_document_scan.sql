-- uses: file_texts
SELECT path,
    CASE split_part(path, '/', 1)
        WHEN 'contracts' THEN 'data-contract'
        WHEN 'dbt' THEN 'dbt-metadata'
        WHEN 'quality' THEN 'quality-rule'
        WHEN 'airflow' THEN 'orchestration'
        WHEN 'flink' THEN 'streaming-sql'
        WHEN 'config' THEN 'cdc-config'
        ELSE 'documentation'
    END AS kind,
    regexp_replace(text, '\r\n?', chr(10), 'g') AS doc_text
FROM file_texts
WHERE regexp_full_match(path, concat_ws('|',
    'README\.md', 'docs/.*\.md', 'contracts/[^/]*\.json', 'config/debezium/[^/]*\.json', 'flink/sql/[^/]*\.sql',
    'dbt/.*\.sql', 'dbt/.*\.yml', 'quality/[^/]*\.yml', 'airflow/dags/[^/]*\.py'), 's')
