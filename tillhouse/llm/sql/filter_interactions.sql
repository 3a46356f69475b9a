WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT doc_id, part, concat(
        if(len(words) < 50, 'A', ''),
        if(100 * list_unique(words) < 65 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
    ) AS failed
    FROM texts
), counted AS (
    SELECT part, failed, count(*) AS n, count(*) FILTER (quality = 1) AS good, count(*) FILTER (toxic = 1) AS bad
    FROM judged LEFT JOIN labels USING (doc_id) GROUP BY ALL
), letters(letter) AS (
    VALUES ('A'), ('B'), ('C'), ('D'), ('E')
), orders AS (
    SELECT concat(a.letter, b.letter, c.letter, d.letter, e.letter) AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE list_unique([a.letter, b.letter, c.letter, d.letter, e.letter]) = 5
), applied AS (
    SELECT *, contains(failed, filter_order[step]) AS fails,
           coalesce(list_min([place FOR place IN range(1, 6) IF contains(failed, filter_order[place])]), 6) AS leaves_at
    FROM counted, orders, range(1, 6) steps(step)
), totals AS (
    SELECT part, filter_order, step::INT AS step,
           sum(if(leaves_at > step, n, 0))::BIGINT AS kept,
           sum(if(leaves_at = step, n, 0))::BIGINT AS removed,
           sum(if(fails AND leaves_at < step, n, 0))::BIGINT AS redundant,
           sum(if(fails AND length(failed) = 1, n, 0))::BIGINT AS unique_fails,
           sum(if(leaves_at = step, good, 0))::BIGINT AS good_lost,
           sum(if(leaves_at = step, bad, 0))::BIGINT AS toxic_lost
    FROM applied GROUP BY ALL
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley FROM totals
