-- Child rows whose non-NULL key has no parent.
SELECT 'monthly_fact.month_key->date_dim.date_key' AS relation, count(*) AS orphan_rows
FROM monthly_fact f WHERE f.month_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM date_dim d WHERE d.date_key = f.month_key)
UNION ALL
SELECT 'observations.series_id->series_dim.series_id', count(*)
FROM observations o WHERE o.series_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM series_dim d WHERE d.series_id = o.series_id)
UNION ALL
SELECT 'observations.source_raw_id->payloads.raw_id', count(*)
FROM observations o WHERE o.source_raw_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM payloads p WHERE p.raw_id = o.source_raw_id)
