-- Least-squares line of cell voltage on current, and Faraday efficiency, per device.
WITH frames AS (
    SELECT DISTINCT run_id, timestamp, electrolyser_id, fault_active, is_tripped,
        CASE WHEN NOT isnan(stack_voltage) THEN stack_voltage / 5 END AS v,
        CASE WHEN NOT isnan(stack_current) THEN stack_current END AS i,
        CASE WHEN NOT isnan(h2_flow_rate) THEN h2_flow_rate END AS h2
    FROM stack_frames
), healthy AS (
    SELECT * FROM frames WHERE fault_active = 0 AND is_tripped = 0
), fits AS (
    SELECT electrolyser_id, count(*) AS n, regr_intercept(v, i) AS a, regr_slope(v, i) AS b, count(DISTINCT i) AS currents
    FROM healthy WHERE v IS NOT NULL AND i IS NOT NULL GROUP BY electrolyser_id
), errors AS (
    SELECT electrolyser_id, sqrt(avg((v - a - b * i) ^ 2)) AS rmse
    FROM healthy JOIN fits USING (electrolyser_id) WHERE v IS NOT NULL AND i IS NOT NULL AND currents > 1 GROUP BY electrolyser_id
), flows AS (
    SELECT electrolyser_id, sum(h2) AS h2, sum(5 * i / (2 * 96485.33212) * 8.31446261815324 * 298.15 / 101325 * 60000) AS expected
    FROM healthy WHERE h2 IS NOT NULL AND i IS NOT NULL GROUP BY electrolyser_id
)
SELECT d.electrolyser_id, coalesce(n, 0) AS n_rows,
    CASE WHEN currents > 1 THEN a END AS reversible_voltage, CASE WHEN currents > 1 THEN b END AS ohmic_resistance, rmse,
    CASE WHEN expected > 0 THEN h2 / expected END AS faraday_efficiency,
    CASE WHEN currents > 1 THEN abs(a - 1.23) <= 0.02 * 1.23 AND abs(b - 0.4) <= 0.05 * 0.4 END AS in_range
FROM (SELECT DISTINCT electrolyser_id FROM frames) d
LEFT JOIN fits USING (electrolyser_id) LEFT JOIN errors USING (electrolyser_id) LEFT JOIN flows USING (electrolyser_id)
