-- uses: warranty_features
-- All columns but the side of the split.
SELECT sale_id, count(*) AS row_count, sum(is_claim)::BIGINT AS claim_rows
FROM warranty_features
GROUP BY sale_id
