-- Trips found and false alarms of nineteen thresholds per model.
WITH frames AS (
    SELECT run_id, timestamp, min(CASE WHEN max(is_tripped) = 1 THEN timestamp END) OVER (PARTITION BY run_id) AS trip_time
    FROM stack_frames GROUP BY run_id, timestamp
), usable AS (
    SELECT run_id, model, timestamp, trip_time, CASE WHEN NOT isnan(score) THEN score END AS score
    FROM frames JOIN frame_scores USING (run_id, timestamp) WHERE trip_time IS NULL OR timestamp < trip_time
), alarms AS (
    SELECT model, k / 20.0::DOUBLE AS threshold, run_id, any_value(trip_time) AS trip_time, min(timestamp) FILTER (score > k / 20.0::DOUBLE) AS first_alarm
    FROM usable, range(1, 20) t(k) GROUP BY model, k, run_id
), counts AS (
    SELECT model, threshold,
        count(*) FILTER (trip_time IS NOT NULL AND first_alarm IS NOT NULL) AS tp, count(*) FILTER (trip_time IS NULL AND first_alarm IS NOT NULL) AS fp,
        count(*) FILTER (trip_time IS NOT NULL AND first_alarm IS NULL) AS fn, count(*) FILTER (trip_time IS NULL AND first_alarm IS NULL) AS tn,
        avg(trip_time - first_alarm) AS mean_lead
    FROM alarms GROUP BY model, threshold
), rates AS (
    SELECT *, coalesce(tp / nullif(tp + fp, 0), 0.0)::DOUBLE AS precision, coalesce(tp / nullif(tp + fn, 0), 0.0)::DOUBLE AS recall FROM counts
), ranked AS (
    SELECT *, precision > 0.85 AND recall > 0.9 AS good, row_number() OVER (PARTITION BY model, good ORDER BY mean_lead DESC NULLS LAST, threshold DESC) AS place FROM rates
)
SELECT model, threshold, tp, fp, fn, tn, precision, recall, mean_lead, good AND place = 1 AS chosen FROM ranked
