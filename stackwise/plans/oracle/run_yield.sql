-- Runs, tripping runs, discarded runs and success rate.
WITH r AS (SELECT run_id, max(CASE WHEN is_tripped = 1 THEN 1 ELSE 0 END) AS trips FROM stack_frames GROUP BY run_id)
SELECT count(*) AS total_runs, count(*) FILTER (WHERE trips = 1) AS kept_runs,
    count(*) - count(*) FILTER (WHERE trips = 1) AS discarded_runs,
    count(*) FILTER (WHERE trips = 1) / count(*) AS success_rate
FROM r
