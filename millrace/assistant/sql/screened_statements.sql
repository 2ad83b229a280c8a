-- The policy, without its length rule, applied to submitted statements and to those in model replies.
WITH submitted AS (
    SELECT *, CASE WHEN try(json_type(model_reply)) = 'OBJECT' THEN model_reply::JSON END AS reply,
        if(endpoint = 'sql', sql_text, reply ->> 'sql') AS statement
    FROM assistant_requests
), stripped AS (
    SELECT *, regexp_replace(statement, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]*;?[\pZ\t-\r\x85]*$', '', 'g') AS body,
        regexp_split_to_array(lower(body), '[^\pL\pN_]') AS words
    FROM submitted
)
SELECT request_id, endpoint, question_id, statement, reply,
    CASE
        WHEN regexp_matches(body, ';|--|/\*') THEN 'multiple_or_comment'
        WHEN words[1] NOT IN ('select', 'with') THEN 'not_select'
        WHEN list_has_any(words, ['insert', 'update', 'delete', 'drop', 'alter', 'create', 'truncate', 'grant',
                                  'revoke', 'load', 'export', 'set', 'use', 'call', 'execute']) THEN 'forbidden_word'
    END AS broken_rule,
    body || if(regexp_matches(lower(body), '[^\pL\pN_]limit[\pZ\t-\r\x85]+\p{Nd}+$'), '', ' LIMIT 100') AS limited
FROM stripped
