-- EDT summary per model and anchor.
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
), pre_trip AS (
    SELECT f.*, t.trip_time, t.trip_time - f.timestamp AS time_to_failure
    FROM frames f
    JOIN (SELECT run_id, min(timestamp) FILTER (WHERE is_tripped = 1) AS trip_time FROM frames GROUP BY run_id) t
      ON f.run_id = t.run_id
    WHERE f.timestamp < t.trip_time
), alarms AS (
    SELECT p.run_id, s.model, min(p.timestamp) FILTER (WHERE CASE WHEN isnan(s.score) OR lower(CAST(s.score AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE s.score END > 0.5) AS first_alarm
    FROM pre_trip p JOIN frame_scores s ON p.run_id = s.run_id AND p.timestamp = s.timestamp
    GROUP BY p.run_id, s.model
),
onset AS (
    SELECT run_id, min(timestamp) AS onset_time FROM (
        SELECT run_id, timestamp, time_to_failure, lag(time_to_failure) OVER (PARTITION BY run_id ORDER BY timestamp) AS prev, row_number() OVER (PARTITION BY run_id ORDER BY timestamp) AS pos
        FROM pre_trip)
    WHERE pos > 1 AND time_to_failure < prev AND time_to_failure < 1000 GROUP BY run_id
),
anchors AS (
    SELECT run_id, 'failure' AS anchor, min(trip_time) AS anchor_time FROM pre_trip GROUP BY run_id
    UNION ALL SELECT run_id, 'onset', onset_time FROM onset
),
per_run AS (
    SELECT a.run_id, a.model, n.anchor, n.anchor_time, a.first_alarm, n.anchor_time - a.first_alarm AS edt,
        CASE WHEN a.first_alarm IS NULL THEN 'missed' WHEN n.anchor_time - a.first_alarm > 0 THEN 'early'
             WHEN n.anchor_time - a.first_alarm < 0 THEN 'late' ELSE 'exact' END AS status
    FROM alarms a JOIN anchors n ON a.run_id = n.run_id
)
SELECT model, anchor,
    coalesce(avg(edt) FILTER (WHERE status <> 'missed'), 0.0) AS mean_edt,
    coalesce(median(edt) FILTER (WHERE status <> 'missed'), 0.0) AS median_edt,
    coalesce(stddev_pop(edt) FILTER (WHERE status <> 'missed'), 0.0) AS std_edt,
    coalesce(min(edt) FILTER (WHERE status <> 'missed'), 0.0) AS min_edt,
    coalesce(max(edt) FILTER (WHERE status <> 'missed'), 0.0) AS max_edt,
    count(*) AS total_runs,
    count(*) FILTER (WHERE status = 'early') AS n_early, count(*) FILTER (WHERE status = 'late') AS n_late,
    count(*) FILTER (WHERE status = 'exact') AS n_exact, count(*) FILTER (WHERE status = 'missed') AS n_missed,
    count(*) FILTER (WHERE status = 'early') / count(*) AS early_rate
FROM per_run GROUP BY model, anchor
