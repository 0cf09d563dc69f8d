-- Scores strictly above 0.5 predict 1.
SELECT run_id, timestamp, model, CASE WHEN isnan(score) OR lower(CAST(score AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE score END AS score,
    CASE WHEN CASE WHEN isnan(score) OR lower(CAST(score AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE score END > 0.5 THEN 1 ELSE 0 END AS predicted
FROM frame_scores
