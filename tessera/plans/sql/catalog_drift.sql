-- Attribute disagreements between the series dimension and the catalog.
WITH j AS (SELECT d.*, c.series_name AS c_name, c.native_frequency AS c_freq, c.units AS c_units,
                  c.seasonal_adjustment AS c_sa, c.source_name AS c_source
           FROM series_dim d JOIN series_catalog c ON c.series_id = d.series_id),
     l AS (
        SELECT series_id, 'series_name' AS attribute, series_name AS dim_value, c_name AS catalog_value FROM j
        UNION ALL SELECT series_id, 'native_frequency', native_frequency, c_freq FROM j
        UNION ALL SELECT series_id, 'units', units, c_units FROM j
        UNION ALL SELECT series_id, 'seasonal_adjustment', seasonal_adjustment, c_sa FROM j
        UNION ALL SELECT series_id, 'source', source, c_source FROM j)
SELECT DISTINCT * FROM l WHERE dim_value IS DISTINCT FROM catalog_value
