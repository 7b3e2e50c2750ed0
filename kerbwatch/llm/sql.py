"""DuckDB reference SQL over ``documents`` for the exactly specified columns of two queries."""

BASE_QUALITY_MEASURES = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, start,
           list(word) OVER (PARTITION BY doc_id ORDER BY start
                            ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS run
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM split)
),
repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS covered
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
         range(8) AS steps(step)
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words,
       len(words) < 20 OR 100 * n_repeat_words > 30 * len(words) AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""

# DuckDB has no CRC-32 function, so compute it by reducing over the bits of the ID's ASCII digits,
# least significant bit of each digit first.
ADD_ONE_SCORES = r"""
WITH folds AS (
    SELECT doc_id, text,
           flatten([[(ascii(digit) >> bit) & 1 FOR bit IN range(8)]
                    FOR digit IN string_split(doc_id::VARCHAR, '')]) AS bits,
           list_reduce(bits::BIGINT[],
                       lambda crc, bit: xor(crc >> 1, (xor(crc, bit) & 1) * 3988292384),
                       4294967295) AS register,
           xor(register, 4294967295) % 7 = 2 AS held_out
    FROM documents
),
tokens AS (
    SELECT doc_id, held_out,
           unnest(list_append(regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM folds
),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS total, count(*) AS kinds FROM counts)
SELECT doc_id, held_out,
       count(*) AS n_tokens,
       count(seen) AS n_known,
       total AS train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (total + kinds + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, total
"""
