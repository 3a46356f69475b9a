-- uses: warranty_indicators
SELECT sale_id, is_claim, (SELECT count(*) FROM warranty_indicators)::INT AS width,
       a.slot AS chipset_slot, b.slot AS ram_slot, c.slot AS storage_slot, d.slot AS battery_slot,
       e.slot AS category_slot
FROM warranty_features
LEFT JOIN warranty_indicators a ON a.feature = 'spec_chipset_' || spec_chipset
LEFT JOIN warranty_indicators b ON b.feature = 'spec_ram_' || spec_ram
LEFT JOIN warranty_indicators c ON c.feature = 'spec_storage_' || spec_storage
LEFT JOIN warranty_indicators d ON d.feature = 'spec_battery_' || spec_battery
LEFT JOIN warranty_indicators e ON e.feature = 'category_name_' || category_name
