-- How every planned run ends, which follows from what its cohort's extract holds.
WITH pupils AS (
    SELECT 'ERE4P' AS sujet, * FROM pupils_g4 UNION ALL BY NAME SELECT 'ERE6P' AS sujet, * FROM pupils_g6
), cohorts AS (
    SELECT sujet, id_client AS no_organisme, annee_prediction AS prediction_pour_annee, moment AS prediction_numero,
        count(*) FILTER (annee = annee_prediction) AS n_targets,
        count(DISTINCT ind_echec_ecriture_examen)
            FILTER (annee < annee_prediction AND ind_echec_ecriture_examen IN (0, 1)) AS n_labels
    FROM (SELECT DISTINCT * FROM pupils) GROUP BY ALL
), stages AS (
    SELECT *,
        if(in_est_fait = '1', in_code_sortie, if(n_targets IS NULL, 'Erreur', 'Complete')) AS ingestion,
        CASE WHEN tp_est_fait IS DISTINCT FROM '1' AND ingestion = 'Complete'
            THEN if(n_targets > 0 AND n_labels = 2, 'Complete', 'Erreur')
        END AS training
    FROM run_ledger LEFT JOIN cohorts USING (sujet, no_organisme, prediction_pour_annee, prediction_numero)
)
SELECT plan_order, sujet, no_organisme, prediction_pour_annee, prediction_numero,
    '1' AS in_est_fait,
    ingestion AS in_code_sortie,
    if(training IS NULL, tp_est_fait, '1') AS tp_est_fait,
    coalesce(training, tp_code_sortie) AS tp_code_sortie,
    if(training = 'Complete', n_targets, NULL) AS n_predicted
FROM stages
