-- Readings published on a topic other than the one their device and sensor use.
WITH r AS (
    SELECT received_at, topic, json_extract_string(payload, '$.el') AS el, json_extract_string(payload, '$.sensor') AS sensor,
        string_split(topic, '/')[2] AS plant
    FROM telemetry
    WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_extract_string(payload, '$.sensor') IS NOT NULL
),
e AS (
    SELECT r.*,
        CASE WHEN r.el = 'PLANT' THEN
                CASE WHEN regexp_matches(r.sensor, '^irradiance_(.+)$')
                     THEN 'electrolyser/' || r.plant || '/irradiance/' || regexp_extract(r.sensor, '^irradiance_(.+)$', 1) END
             ELSE 'electrolyser/' || r.plant || '/' || r.el || '/' || s.topic_suffix END AS expected_topic
    FROM r LEFT JOIN sensor_types s ON s.sensor = r.sensor
)
SELECT received_at, topic, el, sensor, expected_topic FROM e
WHERE expected_topic IS NULL OR topic <> expected_topic
