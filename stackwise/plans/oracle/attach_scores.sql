-- External scores matched to their frames.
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
SELECT f.run_id, f.timestamp, f.electrolyser_id, f.fault_type, f.is_tripped, s.model, CASE WHEN isnan(s.score) OR lower(CAST(s.score AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE s.score END AS score
FROM frames f JOIN frame_scores s ON f.run_id = s.run_id AND f.timestamp = s.timestamp
