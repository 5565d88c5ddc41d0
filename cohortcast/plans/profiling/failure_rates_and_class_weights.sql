-- Failure rates of each cohort's history, validation year and target year.
WITH pupils AS (
    SELECT 'ERE4P' AS sujet, * FROM pupils_g4 UNION ALL BY NAME SELECT 'ERE6P' AS sujet, * FROM pupils_g6
), labels AS (
    SELECT sujet, id_client, annee_prediction, moment, annee,
        if(annee < annee_prediction AND ind_echec_ecriture_examen IN (0, 1), ind_echec_ecriture_examen, NULL)
            AS history_label,
        if(annee = annee_prediction AND ind_echec_ecriture_examen IN (0, 1), ind_echec_ecriture_examen, NULL)
            AS target_label
    FROM pupils
), dated AS (
    SELECT *, max(annee) FILTER (history_label IS NOT NULL) OVER cohort AS validation_year
    FROM labels WINDOW cohort AS (PARTITION BY sujet, id_client, annee_prediction, moment)
)
SELECT sujet, id_client, annee_prediction, moment,
    count(history_label) AS n_history,
    count(*) FILTER (history_label = 1) AS n_history_failed,
    avg(history_label) AS history_rate,
    sum(1 - history_label) / nullif(sum(history_label), 0) AS base_weight,
    validation_year,
    count(*) FILTER (annee = validation_year AND history_label = 1) AS n_validation_failed,
    avg(history_label) FILTER (annee = validation_year) AS validation_rate,
    count(*) FILTER (target_label = 1) AS n_target_failed,
    avg(target_label) AS target_rate
FROM dated GROUP BY ALL
