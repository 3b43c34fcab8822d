WITH texts AS (
    SELECT row_number() OVER () AS place, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
repeated_windows AS (
    SELECT place, first_word
    FROM (
        SELECT place, unnest(range(1, len(words) - 6)) AS first_word,
            unnest(list_transform(range(1, len(words) - 6), lambda i: array_to_string(words[i:i + 7], ' '))) AS passage
        FROM texts
    )
    QUALIFY count(*) OVER (PARTITION BY place, passage) > 1
),
repeats AS (
    SELECT place, count(DISTINCT word) AS n
    FROM (SELECT place, unnest(range(first_word, first_word + 8)) AS word FROM repeated_windows)
    GROUP BY place
),
ledger AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
        length(regexp_replace(body, '[^\pL\pM]', '', 'g')) AS n_letters,
        length(regexp_replace(body, '\P{Lu}', '', 'g')) AS n_capitals,
        if(n_words < 20, 1, 0) + if(100 * n_repeat_words > 30 * n_words, 2, 0) + if(5 * n_symbols > n_words, 4, 0)
            + if(5 * n_capitals > 2 * n_letters, 8, 0) + if(2 * n_letters < word_chars, 16, 0)
            + if(10 * n_dup_lines > 3 * len(lines), 32, 0)
            + if(word_chars BETWEEN 3 * n_words AND 10 * n_words, 0, 64) + if(n_words < 3 * len(lines), 128, 0) AS bits
    FROM texts LEFT JOIN repeats USING (place)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, bits % 4 > 0 AS base_failed,
    bits IN (0, 32, 64, 128) AS kept, bits::BIGINT AS failure_bits, 2 AS policy_version
FROM ledger
