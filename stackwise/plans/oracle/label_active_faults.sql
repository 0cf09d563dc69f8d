-- Faults active on each device tick, from the command intervals.
WITH c AS (
    SELECT received_at AS time, json_extract_string(payload, '$.el') AS el, json_extract_string(payload, '$.fault') AS fault,
        coalesce(TRY_CAST(json_extract(payload, '$.active') AS BOOLEAN), true) AS active
    FROM fault_commands
    WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
),
targets AS (
    SELECT electrolyser_id AS device, electrolyser_id AS el FROM electrolysers
    UNION ALL SELECT electrolyser_id, 'PLANT' FROM electrolysers
),
x AS (
    SELECT t.device, c.fault, c.time, c.active
    FROM c JOIN targets t ON c.el = t.el
    WHERE c.fault IN (SELECT fault_name FROM fault_types)
),
changes AS (
    SELECT *, coalesce(lag(active) OVER (PARTITION BY device, fault ORDER BY time, active), false) AS prev FROM x
),
kept AS (
    SELECT device, fault, time, active FROM changes WHERE active <> prev
),
intervals AS (
    SELECT el, fault, start_time, end_time FROM (
        SELECT device AS el, fault, time AS start_time, active,
            lead(time) OVER (PARTITION BY device, fault ORDER BY time, active) AS end_time
        FROM kept
    ) WHERE active
),
r AS (
    SELECT json_extract_string(payload, '$.el') AS el,
        TRY_CAST(json_extract(payload, '$.timestamp') AS DOUBLE) AS timestamp,
        TRY_CAST(json_extract(payload, '$.sequence_id') AS BIGINT) AS sequence_id
    FROM telemetry
    WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
      AND json_extract_string(payload, '$.sensor') IS NOT NULL
      AND TRY_CAST(json_extract(payload, '$.value') AS DOUBLE) IS NOT NULL
),
ticks AS (
    SELECT el, sequence_id, make_timestamp(CAST(round(min(timestamp) * 1000000) AS BIGINT)) AS tick_time
    FROM r
    WHERE el IS NOT NULL AND timestamp IS NOT NULL AND sequence_id IS NOT NULL AND el <> 'PLANT'
    GROUP BY el, sequence_id
)
SELECT t.el, t.sequence_id, t.tick_time,
    coalesce(list_sort(list_distinct(list(i.fault) FILTER (WHERE i.fault IS NOT NULL))), []::VARCHAR[]) AS active_faults
FROM ticks t
LEFT JOIN intervals i ON i.el = t.el AND i.start_time <= t.tick_time AND (i.end_time IS NULL OR t.tick_time < i.end_time)
GROUP BY t.el, t.sequence_id, t.tick_time
