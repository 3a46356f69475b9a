-- uses: missing_markers
-- The CSV cells that staging turns into null.
SELECT marker AS cell FROM missing_markers UNION ALL SELECT ''
