-- The ledger after the feed and the launches. A new run id is open, so it is stated as 'new'.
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
), trainings AS (
    FROM endings WHERE run_id IN (
        SELECT tp_id_serie FROM run_ledger
        WHERE tp_est_fait IS DISTINCT FROM '1' AND tp_nom_experience != '' AND tp_id_serie != ''
    )
), fed AS (
    SELECT run_ledger.* REPLACE (
        CASE WHEN ingestions.code = 'Annulé' THEN '0' WHEN ingestions.code IS NOT NULL THEN '1' ELSE in_est_fait END
            AS in_est_fait,
        coalesce(ingestions.code, in_code_sortie) AS in_code_sortie,
        coalesce(ingestions.ended, in_date_execution) AS in_date_execution,
        if(trainings.code IS NULL, tp_est_fait, '1') AS tp_est_fait,
        coalesce(trainings.code, tp_code_sortie) AS tp_code_sortie,
        coalesce(trainings.ended, tp_date_execution) AS tp_date_execution
    )
    FROM run_ledger
    LEFT JOIN ingestions ON ingestions.run_id = in_id_serie
    LEFT JOIN trainings ON trainings.run_id = tp_id_serie
), due AS (
    SELECT *,
        in_est_fait IS DISTINCT FROM '1'
            AND (coalesce(in_id_serie, '') = '' OR in_code_sortie IS NOT DISTINCT FROM 'Annulé') AS in_launched,
        tp_est_fait IS DISTINCT FROM '1' AND coalesce(tp_id_serie, '') = ''
            AND (in_est_fait = '1' AND in_code_sortie = 'Complete') IS TRUE AS tp_launched
    FROM fed
)
SELECT * REPLACE (
    if(in_launched, concat_ws('_', 'IN', sujet, no_organisme, prediction_pour_annee, prediction_numero),
        in_nom_experience) AS in_nom_experience,
    if(in_launched, 'new', in_id_serie) AS in_id_serie,
    if(in_launched, '0', in_est_fait) AS in_est_fait,
    if(in_launched, '0', in_code_sortie) AS in_code_sortie,
    if(in_launched, '0', in_est_verifie) AS in_est_verifie,
    if(tp_launched, concat_ws('_', 'TP', sujet, no_organisme, prediction_pour_annee, prediction_numero),
        tp_nom_experience) AS tp_nom_experience,
    if(tp_launched, 'new', tp_id_serie) AS tp_id_serie,
    if(tp_launched, '0', tp_est_fait) AS tp_est_fait,
    if(tp_launched, '0', tp_code_sortie) AS tp_code_sortie,
    if(tp_launched, '0', tp_est_verifie) AS tp_est_verifie,
    if(tp_launched, '', tp_est_verifie_par_assistant) AS tp_est_verifie_par_assistant
)
FROM due
