-- Watched runs that are still going after two hours.
WITH runs AS (
    SELECT run_id, min(event_at) AS started_at, last(run_status ORDER BY event_at, event_id) AS last_status,
        (epoch_us(max(max(event_at)) OVER ()) - epoch_us(min(event_at))) // 1000000 AS elapsed_seconds
    FROM run_events GROUP BY run_id
), stages AS (
    SELECT plan_order, 'IN' AS stage, in_id_serie AS run_id, in_est_fait AS done, in_nom_experience AS name
    FROM run_ledger
    UNION ALL
    SELECT plan_order, 'TP', tp_id_serie, tp_est_fait, tp_nom_experience FROM run_ledger
)
SELECT plan_order, stage, run_id, started_at, last_status, elapsed_seconds
FROM stages JOIN runs USING (run_id)
WHERE done IS DISTINCT FROM '1' AND name != '' AND run_id != ''
    AND coalesce(last_status, '') NOT IN ('Completed', 'Failed', 'Canceled') AND elapsed_seconds > 7200
