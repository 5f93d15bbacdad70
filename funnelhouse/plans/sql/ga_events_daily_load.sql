-- uses: export_rows
SELECT unnest(flat)
FROM export_rows
WHERE is_final
  AND is_current = (flat.event_date BETWEEN DATE '2025-03-27' AND DATE '2025-03-31')
  AND (NOT is_current OR table_suffix BETWEEN '20250327' AND '20250331')
