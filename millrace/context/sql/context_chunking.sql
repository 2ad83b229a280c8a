-- Each row of `slices` holds one slice and the text that the next slice starts from.
-- uses: context_document_scan
WITH RECURSIVE slices (path, slice_no, slice, rest) AS (
    SELECT path, 0, '', regexp_replace(doc_text, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
    FROM context_document_scan
    UNION ALL
    SELECT path, slice_no + 1, left(rest, size), CASE WHEN length(rest) > 1800 THEN substr(rest, size - 199) END
    FROM (
        SELECT *, instr(reverse(substr(rest, 901, 900)), chr(10)) AS back,
            if(length(rest) > 1800, 1800 - back, 1800) AS size
        FROM slices
        WHERE rest IS NOT NULL
    )
)
SELECT path, (row_number() OVER (PARTITION BY path ORDER BY slice_no) - 1)::INTEGER AS chunk_index, content
FROM (SELECT *, regexp_replace(slice, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS content
    FROM slices)
WHERE content <> ''
