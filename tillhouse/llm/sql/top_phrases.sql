WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )) AS piece
    FROM documents
), worded AS MATERIALIZED (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces
), places AS (
    SELECT lang, unnest(words) AS w1, unnest(words[2:]) AS w2, unnest(words[3:]) AS w3, unnest(words[4:]) AS w4 FROM worded
), occurrences AS (
    SELECT lang, unnest([w1, w1 || ' ' || w2, w1 || ' ' || w2 || ' ' || w3, w1 || ' ' || w2 || ' ' || w3 || ' ' || w4]) AS phrase
    FROM places
), frequent AS MATERIALIZED (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(phrase) AS f
    FROM occurrences GROUP BY lang, phrase HAVING f >= 30
), inner_parts AS (
    SELECT lang, f, len(words) AS size, unnest([words[1:2], words[2:3], words[3:4], words[1:3], words[2:4]]) AS part FROM frequent
), nested AS MATERIALIZED (
    SELECT lang, array_to_string(part, ' ') AS phrase, max(f) AS around FROM inner_parts WHERE len(part) < size GROUP BY 1, 2
), cuts AS MATERIALIZED (
    SELECT lang, phrase, f AS a, cut, array_to_string(words[:cut], ' ') AS head, array_to_string(words[cut + 1:], ' ') AS tail
    FROM (SELECT *, unnest(range(1, len(words))) AS cut FROM frequent) LEFT JOIN nested USING (lang, phrase)
    WHERE 100 * coalesce(around, 0) < 80 * f
), weakest AS (
    SELECT lang, phrase, a, l, r, (2000000 * a::HUGEINT // (l + r))::BIGINT AS score
    FROM cuts
    JOIN (SELECT lang, phrase AS head, f AS l FROM frequent) USING (lang, head)
    JOIN (SELECT lang, phrase AS tail, f AS r FROM frequent) USING (lang, tail)
    QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM weakest JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM worded GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
