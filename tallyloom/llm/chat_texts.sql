WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS speaker, coalesce(text, '') AS said FROM conversations
),
written AS (
    SELECT *, md5(md5(speaker) || said) AS digest,
        '<|im_start|>' || regexp_replace(speaker, '<(\|im_(start|end)\|>)', '< \1', 'g') || chr(10) AS head,
        regexp_replace(said, '<(\|im_(start|end)\|>)', '< \1', 'g') || '<|im_end|>' AS body
    FROM turns
),
chats AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(head || body || chr(10), '' ORDER BY turn NULLS FIRST, digest) AS text,
        sum(if(speaker = 'assistant', length(body), 0))::BIGINT AS trained_chars
    FROM written
    GROUP BY conv_id
)
SELECT min(conv_id) AS conv_id, 0 AS part, n_turns, count(*) AS n_copies, text, trained_chars
FROM chats
GROUP BY n_turns, text, trained_chars
-- In sorted order, a text that is continued at all is continued by the next one.
QUALIFY NOT starts_with(lead(text, 1, '') OVER (ORDER BY text), text)
