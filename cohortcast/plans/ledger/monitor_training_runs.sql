-- The ledger with the endings of its watched trainings.
WITH endings AS (
    SELECT run_id, strftime(make_timestamp(epoch_us(event_at)), '%Y-%m-%d %H:%M') AS ended,
        CASE run_status WHEN 'Completed' THEN 'Complete' WHEN 'Failed' THEN 'Erreur' WHEN 'Canceled' THEN 'Annulé' END
            AS code
    FROM run_events
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_at DESC, event_id DESC) = 1 AND code IS NOT NULL
), trainings AS (
    FROM endings WHERE run_id IN (
        SELECT tp_id_serie FROM run_ledger
        WHERE tp_est_fait IS DISTINCT FROM '1' AND tp_nom_experience != '' AND tp_id_serie != ''
    )
)
SELECT run_ledger.* REPLACE (
    if(trainings.code IS NULL, tp_est_fait, '1') AS tp_est_fait,
    coalesce(trainings.code, tp_code_sortie) AS tp_code_sortie,
    coalesce(trainings.ended, tp_date_execution) AS tp_date_execution
)
FROM run_ledger
LEFT JOIN trainings ON trainings.run_id = tp_id_serie
