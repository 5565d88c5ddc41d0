-- Every run once the whole feed has arrived.
SELECT run_id, count(DISTINCT event_id) AS n_events, min(event_at) AS started_at,
    min(event_at) FILTER (run_status IN ('Completed', 'Failed', 'Canceled')) AS ended_at,
    last(run_status ORDER BY event_at, event_id) AS last_status,
    (epoch_us(coalesce(ended_at, max(max(event_at)) OVER ())) - epoch_us(started_at)) // 1000000 AS elapsed_seconds,
    elapsed_seconds > 7200 AS timed_out
FROM run_events GROUP BY run_id
