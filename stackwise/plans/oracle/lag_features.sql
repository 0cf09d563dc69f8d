-- Each sensor 1, 5 and 10 rows earlier in its run.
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
)
SELECT run_id, timestamp,
    lag(cell_1_voltage, 1) OVER (PARTITION BY run_id ORDER BY timestamp) AS cell_1_voltage_lag_1,
    lag(cell_1_voltage, 5) OVER (PARTITION BY run_id ORDER BY timestamp) AS cell_1_voltage_lag_5,
    lag(cell_1_voltage, 10) OVER (PARTITION BY run_id ORDER BY timestamp) AS cell_1_voltage_lag_10,
    lag(cell_2_voltage, 1) OVER (PARTITION BY run_id ORDER BY timestamp) AS cell_2_voltage_lag_1,
    lag(cell_2_voltage, 5) OVER (PARTITION BY run_id ORDER BY timestamp) AS cell_2_voltage_lag_5,
    lag(cell_2_voltage, 10) OVER (PARTITION BY run_id ORDER BY timestamp) AS cell_2_voltage_lag_10,
    lag(cell_3_voltage, 1) OVER (PARTITION BY run_id ORDER BY timestamp) AS cell_3_voltage_lag_1,
    lag(cell_3_voltage, 5) OVER (PARTITION BY run_id ORDER BY timestamp) AS cell_3_voltage_lag_5,
    lag(cell_3_voltage, 10) OVER (PARTITION BY run_id ORDER BY timestamp) AS cell_3_voltage_lag_10,
    lag(cell_4_voltage, 1) OVER (PARTITION BY run_id ORDER BY timestamp) AS cell_4_voltage_lag_1,
    lag(cell_4_voltage, 5) OVER (PARTITION BY run_id ORDER BY timestamp) AS cell_4_voltage_lag_5,
    lag(cell_4_voltage, 10) OVER (PARTITION BY run_id ORDER BY timestamp) AS cell_4_voltage_lag_10,
    lag(cell_5_voltage, 1) OVER (PARTITION BY run_id ORDER BY timestamp) AS cell_5_voltage_lag_1,
    lag(cell_5_voltage, 5) OVER (PARTITION BY run_id ORDER BY timestamp) AS cell_5_voltage_lag_5,
    lag(cell_5_voltage, 10) OVER (PARTITION BY run_id ORDER BY timestamp) AS cell_5_voltage_lag_10,
    lag(stack_current, 1) OVER (PARTITION BY run_id ORDER BY timestamp) AS stack_current_lag_1,
    lag(stack_current, 5) OVER (PARTITION BY run_id ORDER BY timestamp) AS stack_current_lag_5,
    lag(stack_current, 10) OVER (PARTITION BY run_id ORDER BY timestamp) AS stack_current_lag_10,
    lag(stack_voltage, 1) OVER (PARTITION BY run_id ORDER BY timestamp) AS stack_voltage_lag_1,
    lag(stack_voltage, 5) OVER (PARTITION BY run_id ORDER BY timestamp) AS stack_voltage_lag_5,
    lag(stack_voltage, 10) OVER (PARTITION BY run_id ORDER BY timestamp) AS stack_voltage_lag_10,
    lag(stack_temperature, 1) OVER (PARTITION BY run_id ORDER BY timestamp) AS stack_temperature_lag_1,
    lag(stack_temperature, 5) OVER (PARTITION BY run_id ORDER BY timestamp) AS stack_temperature_lag_5,
    lag(stack_temperature, 10) OVER (PARTITION BY run_id ORDER BY timestamp) AS stack_temperature_lag_10,
    lag(stack_pressure, 1) OVER (PARTITION BY run_id ORDER BY timestamp) AS stack_pressure_lag_1,
    lag(stack_pressure, 5) OVER (PARTITION BY run_id ORDER BY timestamp) AS stack_pressure_lag_5,
    lag(stack_pressure, 10) OVER (PARTITION BY run_id ORDER BY timestamp) AS stack_pressure_lag_10,
    lag(h2_flow_rate, 1) OVER (PARTITION BY run_id ORDER BY timestamp) AS h2_flow_rate_lag_1,
    lag(h2_flow_rate, 5) OVER (PARTITION BY run_id ORDER BY timestamp) AS h2_flow_rate_lag_5,
    lag(h2_flow_rate, 10) OVER (PARTITION BY run_id ORDER BY timestamp) AS h2_flow_rate_lag_10,
    lag(o2_flow_rate, 1) OVER (PARTITION BY run_id ORDER BY timestamp) AS o2_flow_rate_lag_1,
    lag(o2_flow_rate, 5) OVER (PARTITION BY run_id ORDER BY timestamp) AS o2_flow_rate_lag_5,
    lag(o2_flow_rate, 10) OVER (PARTITION BY run_id ORDER BY timestamp) AS o2_flow_rate_lag_10,
    lag(water_flow, 1) OVER (PARTITION BY run_id ORDER BY timestamp) AS water_flow_lag_1,
    lag(water_flow, 5) OVER (PARTITION BY run_id ORDER BY timestamp) AS water_flow_lag_5,
    lag(water_flow, 10) OVER (PARTITION BY run_id ORDER BY timestamp) AS water_flow_lag_10,
    lag(tank_pressure, 1) OVER (PARTITION BY run_id ORDER BY timestamp) AS tank_pressure_lag_1,
    lag(tank_pressure, 5) OVER (PARTITION BY run_id ORDER BY timestamp) AS tank_pressure_lag_5,
    lag(tank_pressure, 10) OVER (PARTITION BY run_id ORDER BY timestamp) AS tank_pressure_lag_10,
    lag(irradiance, 1) OVER (PARTITION BY run_id ORDER BY timestamp) AS irradiance_lag_1,
    lag(irradiance, 5) OVER (PARTITION BY run_id ORDER BY timestamp) AS irradiance_lag_5,
    lag(irradiance, 10) OVER (PARTITION BY run_id ORDER BY timestamp) AS irradiance_lag_10
FROM frames
