-- Monthly measures of the preset mart. Means are computed exactly in
-- millionths and rounded half away from zero: sign(m) * ((2|m| + n k) // (2 n k)).
WITH v AS (
    SELECT series_id, last_day(observation_date) AS me,
           CAST(CAST(observation_value AS DECIMAL(38, 6)) * 1000000 AS HUGEINT) AS u
    FROM observations
    WHERE NOT is_missing AND observation_value IS NOT NULL AND observation_date IS NOT NULL
), g AS (
    SELECT me,
        sum(u) FILTER (WHERE series_id = 'DGS10') AS s10, count(u) FILTER (WHERE series_id = 'DGS10') AS n10,
        sum(u) FILTER (WHERE series_id = 'DGS2') AS s2, count(u) FILTER (WHERE series_id = 'DGS2') AS n2,
        sum(u) FILTER (WHERE series_id = 'DFF') AS sff, count(u) FILTER (WHERE series_id = 'DFF') AS nff,
        sum(u) FILTER (WHERE series_id = 'SOFR') AS ssofr, count(u) FILTER (WHERE series_id = 'SOFR') AS nsofr,
        sum(u) FILTER (WHERE series_id = 'CCLACBW027SBOG') AS scc, count(u) FILTER (WHERE series_id = 'CCLACBW027SBOG') AS ncc,
        max(u) FILTER (WHERE series_id = 'TOTALSL') AS mtot,
        max(u) FILTER (WHERE series_id = 'UNRATE') AS munr,
        max(u) FILTER (WHERE series_id = 'DRCCLACBS') AS mdel
    FROM v GROUP BY me
)
SELECT
    CAST(strftime(me, '%Y%m%d') AS INTEGER) AS month_key,
    CAST(CAST(sign(s10) * ((2 * abs(s10) + n10) // (2 * n10)) AS BIGINT) * CAST(0.000001 AS DECIMAL(18, 6)) AS DECIMAL(18, 6)) AS dgs10_avg,
    CAST(CAST(sign(s2) * ((2 * abs(s2) + n2) // (2 * n2)) AS BIGINT) * CAST(0.000001 AS DECIMAL(18, 6)) AS DECIMAL(18, 6)) AS dgs2_avg,
    CAST(CAST(sign(s10 * n2 - s2 * n10) * ((2 * abs(s10 * n2 - s2 * n10) + n10 * n2) // (2 * n10 * n2)) AS BIGINT)
         * CAST(0.000001 AS DECIMAL(18, 6)) AS DECIMAL(18, 6)) AS t10y2y_avg,
    CAST(CAST(sign(sff) * ((2 * abs(sff) + nff) // (2 * nff)) AS BIGINT) * CAST(0.000001 AS DECIMAL(18, 6)) AS DECIMAL(18, 6)) AS dff_avg,
    CAST(CAST(sign(ssofr) * ((2 * abs(ssofr) + nsofr) // (2 * nsofr)) AS BIGINT) * CAST(0.000001 AS DECIMAL(18, 6)) AS DECIMAL(18, 6)) AS sofr_avg,
    CAST(CAST(sign(scc) * ((2 * abs(scc) + ncc * 10000) // (2 * ncc * 10000)) AS BIGINT) * CAST(0.01 AS DECIMAL(18, 2)) AS DECIMAL(18, 2)) AS cc_balance_avg,
    TRY_CAST(CAST(sign(mtot) * ((2 * abs(mtot) + 10000) // 20000) AS BIGINT) * CAST(0.01 AS DECIMAL(18, 2)) AS DECIMAL(18, 2)) AS consumer_credit_total,
    TRY_CAST(CAST(sign(munr) * ((2 * abs(munr) + 100) // 200) AS BIGINT) * CAST(0.0001 AS DECIMAL(10, 4)) AS DECIMAL(10, 4)) AS unemployment_rate,
    TRY_CAST(CAST(sign(mdel) * ((2 * abs(mdel) + 100) // 200) AS BIGINT) * CAST(0.0001 AS DECIMAL(10, 4)) AS DECIMAL(10, 4)) AS cc_delinquency_rate
FROM g
