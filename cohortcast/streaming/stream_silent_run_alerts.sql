-- The alerts once the whole feed has arrived.
WITH judged AS (
    SELECT *, epoch_us(event_at) AS us,
        max(us) OVER (PARTITION BY run_id ORDER BY event_id) - us > 600e6 AS is_late,
        max(us) OVER () AS feed_time
    FROM (SELECT DISTINCT event_id, run_id, run_status, event_at FROM run_events)
)
SELECT event_id, run_id, run_status, event_at::TIMESTAMPTZ AS event_at, if(is_late, 'late', 'silent') AS alert_kind
FROM judged
QUALIFY is_late OR (
    coalesce(run_status NOT IN ('Completed', 'Failed', 'Canceled'), true)
    AND lead(us, 1, feed_time) OVER (PARTITION BY run_id, is_late ORDER BY us, event_id) - us > 7200e6
)
