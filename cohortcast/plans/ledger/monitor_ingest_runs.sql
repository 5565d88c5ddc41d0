-- The ledger with the endings of its watched ingestions.
WITH endings AS (
    SELECT run_id, strftime(make_timestamp(epoch_us(event_at)), '%Y-%m-%d %H:%M') AS ended,
        CASE run_status WHEN 'Completed' THEN 'Complete' WHEN 'Failed' THEN 'Erreur' WHEN 'Canceled' THEN 'Annulé' END
            AS code
    FROM run_events
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_at DESC, event_id DESC) = 1 AND code IS NOT NULL
), ingestions AS (
    FROM endings WHERE run_id IN (
        SELECT in_id_serie FROM run_ledger
        WHERE in_est_fait IS DISTINCT FROM '1' AND in_nom_experience != '' AND in_id_serie != ''
    )
)
SELECT run_ledger.* REPLACE (
    CASE WHEN ingestions.code = 'Annulé' THEN '0' WHEN ingestions.code IS NOT NULL THEN '1' ELSE in_est_fait END
        AS in_est_fait,
    coalesce(ingestions.code, in_code_sortie) AS in_code_sortie,
    coalesce(ingestions.ended, in_date_execution) AS in_date_execution
)
FROM run_ledger
LEFT JOIN ingestions ON ingestions.run_id = in_id_serie
