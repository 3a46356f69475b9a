-- uses: warranty_features
SELECT is_claim, count(*) AS row_count, row_count / sum(row_count) OVER () AS share,
       (row_number() OVER (ORDER BY row_count DESC, is_claim))::INT AS place,
       sum(row_count) OVER () / (count(*) OVER () * row_count) AS balanced_weight,
       if(is_claim = 0, 1, (sum(row_count) OVER () - row_count) / row_count) AS scaled_weight
FROM warranty_features
GROUP BY is_claim
