-- Topic segments: root, plant, device, irradiance channel, suffix.
WITH s AS (SELECT received_at, topic, string_split(topic, '/') AS seg FROM telemetry)
SELECT received_at, topic, seg[1] AS root, seg[2] AS plant,
    CASE WHEN coalesce(seg[3] = 'irradiance', false) THEN NULL ELSE seg[3] END AS el,
    CASE WHEN coalesce(seg[3] = 'irradiance', false) THEN TRY_CAST(seg[4] AS INTEGER) END AS channel,
    CASE WHEN coalesce(seg[3] = 'irradiance', false) THEN 'irradiance'
         WHEN len(seg) >= 4 THEN array_to_string(seg[4:], '/') END AS suffix
FROM s
