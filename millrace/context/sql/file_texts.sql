-- Files as text. An invalid file is cut into the longest starts of UTF-8 sequences, and each is read alone.
SELECT path, modified_at, coalesce(try(decode(content)), list_reduce([
    coalesce(try(decode(unhex(bytes))), chr(65533))
    FOR bytes IN regexp_extract_all(hex(content), concat_ws('|',
        '(C[2-F]|D.)[8-B].',
        '(E0[AB].|ED[89].|E[1-CEF][8-B].)([8-B].)?',
        '(F0[9-B].|F48.|F[1-3][8-B].)([8-B].){0,2}',
        '([0-7].)+',
        '..'))
], lambda text, more: text || more)) AS text
FROM workspace_files
