-- uses: context_document_scan, context_chunking
WITH hashed AS (
    SELECT *, sha256(content) AS content_hash,
        sha1(unhex('6ba7b8119dad11d180b400c04fd430c8') || encode(concat_ws(':', path, chunk_index, content_hash)))
        AS digest
    FROM context_chunking JOIN context_document_scan USING (path)
)
SELECT concat_ws('-', digest[1:8], digest[9:12], '5' || digest[14:16],
        printf('%x', ('0x' || digest[17])::INTEGER % 4 + 8) || digest[18:20], digest[21:32]) AS chunk_id,
    path, kind, chunk_index, content, content_hash
FROM hashed
