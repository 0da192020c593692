-- Fraction of rows flagged missing per series.
SELECT series_id, CAST(count(*) FILTER (WHERE is_missing) AS DOUBLE) / count(*) AS missing_rate
FROM observations GROUP BY series_id ORDER BY series_id
