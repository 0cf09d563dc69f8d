-- Least-squares slope on row position over the last 10, 30 and 60 rows.
WITH frames AS (
    SELECT DISTINCT run_id, electrolyser_id, timestamp,
        CASE WHEN isnan(cell_1_voltage) OR lower(CAST(cell_1_voltage AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE cell_1_voltage END AS cell_1_voltage,
        CASE WHEN isnan(cell_2_voltage) OR lower(CAST(cell_2_voltage AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE cell_2_voltage END AS cell_2_voltage,
        CASE WHEN isnan(cell_3_voltage) OR lower(CAST(cell_3_voltage AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE cell_3_voltage END AS cell_3_voltage,
        CASE WHEN isnan(cell_4_voltage) OR lower(CAST(cell_4_voltage AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE cell_4_voltage END AS cell_4_voltage,
        CASE WHEN isnan(cell_5_voltage) OR lower(CAST(cell_5_voltage AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE cell_5_voltage END AS cell_5_voltage,
        CASE WHEN isnan(stack_current) OR lower(CAST(stack_current AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE stack_current END AS stack_current,
        CASE WHEN isnan(stack_voltage) OR lower(CAST(stack_voltage AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE stack_voltage END AS stack_voltage,
        CASE WHEN isnan(stack_temperature) OR lower(CAST(stack_temperature AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE stack_temperature END AS stack_temperature,
        CASE WHEN isnan(stack_pressure) OR lower(CAST(stack_pressure AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE stack_pressure END AS stack_pressure,
        CASE WHEN isnan(h2_flow_rate) OR lower(CAST(h2_flow_rate AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE h2_flow_rate END AS h2_flow_rate,
        CASE WHEN isnan(o2_flow_rate) OR lower(CAST(o2_flow_rate AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE o2_flow_rate END AS o2_flow_rate,
        CASE WHEN isnan(water_flow) OR lower(CAST(water_flow AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE water_flow END AS water_flow,
        CASE WHEN isnan(tank_pressure) OR lower(CAST(tank_pressure AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE tank_pressure END AS tank_pressure,
        CASE WHEN isnan(h2_o2_ratio) OR lower(CAST(h2_o2_ratio AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE h2_o2_ratio END AS h2_o2_ratio,
        CASE WHEN isnan(efficiency) OR lower(CAST(efficiency AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE efficiency END AS efficiency,
        CASE WHEN isnan(power) OR lower(CAST(power AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE power END AS power,
        CASE WHEN isnan(irradiance) OR lower(CAST(irradiance AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE irradiance END AS irradiance,
        fault_type, fault_active, fault_severity, is_tripped
    FROM stack_frames
),
p AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY timestamp) AS pos FROM frames)
SELECT run_id, timestamp,
    CASE WHEN count(cell_1_voltage) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) >= 2 THEN regr_slope(cell_1_voltage, pos) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) END AS cell_1_voltage_slope_10s,
    CASE WHEN count(cell_1_voltage) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) >= 2 THEN regr_slope(cell_1_voltage, pos) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS cell_1_voltage_slope_30s,
    CASE WHEN count(cell_1_voltage) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) >= 2 THEN regr_slope(cell_1_voltage, pos) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) END AS cell_1_voltage_slope_60s,
    CASE WHEN count(cell_2_voltage) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) >= 2 THEN regr_slope(cell_2_voltage, pos) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) END AS cell_2_voltage_slope_10s,
    CASE WHEN count(cell_2_voltage) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) >= 2 THEN regr_slope(cell_2_voltage, pos) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS cell_2_voltage_slope_30s,
    CASE WHEN count(cell_2_voltage) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) >= 2 THEN regr_slope(cell_2_voltage, pos) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) END AS cell_2_voltage_slope_60s,
    CASE WHEN count(cell_3_voltage) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) >= 2 THEN regr_slope(cell_3_voltage, pos) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) END AS cell_3_voltage_slope_10s,
    CASE WHEN count(cell_3_voltage) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) >= 2 THEN regr_slope(cell_3_voltage, pos) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS cell_3_voltage_slope_30s,
    CASE WHEN count(cell_3_voltage) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) >= 2 THEN regr_slope(cell_3_voltage, pos) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) END AS cell_3_voltage_slope_60s,
    CASE WHEN count(cell_4_voltage) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) >= 2 THEN regr_slope(cell_4_voltage, pos) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) END AS cell_4_voltage_slope_10s,
    CASE WHEN count(cell_4_voltage) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) >= 2 THEN regr_slope(cell_4_voltage, pos) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS cell_4_voltage_slope_30s,
    CASE WHEN count(cell_4_voltage) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) >= 2 THEN regr_slope(cell_4_voltage, pos) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) END AS cell_4_voltage_slope_60s,
    CASE WHEN count(cell_5_voltage) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) >= 2 THEN regr_slope(cell_5_voltage, pos) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) END AS cell_5_voltage_slope_10s,
    CASE WHEN count(cell_5_voltage) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) >= 2 THEN regr_slope(cell_5_voltage, pos) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS cell_5_voltage_slope_30s,
    CASE WHEN count(cell_5_voltage) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) >= 2 THEN regr_slope(cell_5_voltage, pos) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) END AS cell_5_voltage_slope_60s,
    CASE WHEN count(stack_current) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) >= 2 THEN regr_slope(stack_current, pos) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) END AS stack_current_slope_10s,
    CASE WHEN count(stack_current) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) >= 2 THEN regr_slope(stack_current, pos) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS stack_current_slope_30s,
    CASE WHEN count(stack_current) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) >= 2 THEN regr_slope(stack_current, pos) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) END AS stack_current_slope_60s,
    CASE WHEN count(stack_voltage) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) >= 2 THEN regr_slope(stack_voltage, pos) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) END AS stack_voltage_slope_10s,
    CASE WHEN count(stack_voltage) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) >= 2 THEN regr_slope(stack_voltage, pos) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS stack_voltage_slope_30s,
    CASE WHEN count(stack_voltage) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) >= 2 THEN regr_slope(stack_voltage, pos) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) END AS stack_voltage_slope_60s,
    CASE WHEN count(stack_temperature) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) >= 2 THEN regr_slope(stack_temperature, pos) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) END AS stack_temperature_slope_10s,
    CASE WHEN count(stack_temperature) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) >= 2 THEN regr_slope(stack_temperature, pos) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS stack_temperature_slope_30s,
    CASE WHEN count(stack_temperature) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) >= 2 THEN regr_slope(stack_temperature, pos) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) END AS stack_temperature_slope_60s,
    CASE WHEN count(stack_pressure) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) >= 2 THEN regr_slope(stack_pressure, pos) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) END AS stack_pressure_slope_10s,
    CASE WHEN count(stack_pressure) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) >= 2 THEN regr_slope(stack_pressure, pos) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS stack_pressure_slope_30s,
    CASE WHEN count(stack_pressure) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) >= 2 THEN regr_slope(stack_pressure, pos) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) END AS stack_pressure_slope_60s,
    CASE WHEN count(h2_flow_rate) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) >= 2 THEN regr_slope(h2_flow_rate, pos) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) END AS h2_flow_rate_slope_10s,
    CASE WHEN count(h2_flow_rate) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) >= 2 THEN regr_slope(h2_flow_rate, pos) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS h2_flow_rate_slope_30s,
    CASE WHEN count(h2_flow_rate) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) >= 2 THEN regr_slope(h2_flow_rate, pos) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) END AS h2_flow_rate_slope_60s,
    CASE WHEN count(o2_flow_rate) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) >= 2 THEN regr_slope(o2_flow_rate, pos) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) END AS o2_flow_rate_slope_10s,
    CASE WHEN count(o2_flow_rate) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) >= 2 THEN regr_slope(o2_flow_rate, pos) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS o2_flow_rate_slope_30s,
    CASE WHEN count(o2_flow_rate) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) >= 2 THEN regr_slope(o2_flow_rate, pos) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) END AS o2_flow_rate_slope_60s,
    CASE WHEN count(water_flow) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) >= 2 THEN regr_slope(water_flow, pos) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) END AS water_flow_slope_10s,
    CASE WHEN count(water_flow) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) >= 2 THEN regr_slope(water_flow, pos) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS water_flow_slope_30s,
    CASE WHEN count(water_flow) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) >= 2 THEN regr_slope(water_flow, pos) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) END AS water_flow_slope_60s,
    CASE WHEN count(tank_pressure) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) >= 2 THEN regr_slope(tank_pressure, pos) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) END AS tank_pressure_slope_10s,
    CASE WHEN count(tank_pressure) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) >= 2 THEN regr_slope(tank_pressure, pos) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS tank_pressure_slope_30s,
    CASE WHEN count(tank_pressure) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) >= 2 THEN regr_slope(tank_pressure, pos) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) END AS tank_pressure_slope_60s,
    CASE WHEN count(irradiance) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) >= 2 THEN regr_slope(irradiance, pos) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) END AS irradiance_slope_10s,
    CASE WHEN count(irradiance) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) >= 2 THEN regr_slope(irradiance, pos) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS irradiance_slope_30s,
    CASE WHEN count(irradiance) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) >= 2 THEN regr_slope(irradiance, pos) OVER (PARTITION BY run_id ORDER BY timestamp ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) END AS irradiance_slope_60s
FROM p
