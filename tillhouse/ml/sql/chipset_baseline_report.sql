-- uses: warranty_features
WITH scored AS (
    SELECT is_claim AS actual,
           (sum(is_claim) OVER chipset * count(*) OVER ()
                > sum(is_claim) OVER () * count(*) OVER chipset)::INT AS predicted
    FROM warranty_features
    WINDOW chipset AS (PARTITION BY spec_chipset)
), classes AS (
    SELECT class::VARCHAR AS line, count(*) FILTER (actual = class) AS support,
           count(*) FILTER (actual = predicted) AS hits,
           coalesce(hits / nullif(count(*) FILTER (predicted = class), 0), 0) AS p,
           coalesce(hits / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM range(2) t (class) LEFT JOIN scored ON class IN (actual, predicted)
    GROUP BY class
), lines (line, precision_score, recall_score, f1_score, support) AS (
    SELECT line, p, r, f, support FROM classes
    UNION ALL
    SELECT 'macro', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes
    UNION ALL
    SELECT 'weighted', coalesce(sum(COLUMNS('^[prf]$') * support) / nullif(sum(support), 0), 0),
           sum(support)::BIGINT
    FROM classes
)
SELECT *, (SELECT coalesce(avg((actual = predicted)::INT), 0) FROM scored) AS accuracy FROM lines
