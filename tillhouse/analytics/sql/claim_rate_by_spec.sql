-- uses: warranty_features
SELECT feature, feature_level, count(*) AS row_count, sum(is_claim)::BIGINT AS claim_rows,
       claim_rows / row_count AS claim_rate,
       claim_rate / (SELECT nullif(sum(is_claim), 0) / count(*) FROM warranty_features) AS lift
FROM (UNPIVOT warranty_features ON spec_chipset, spec_ram, spec_storage, spec_battery, category_name
      INTO NAME feature VALUE feature_level)
GROUP BY feature, feature_level
