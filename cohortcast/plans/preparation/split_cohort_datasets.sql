-- The splits that each distinct pupil row belongs to.
WITH pupils AS (
    SELECT 'ERE4P' AS sujet, * FROM pupils_g4 UNION ALL BY NAME SELECT 'ERE6P' AS sujet, * FROM pupils_g6
), dated AS (
    SELECT DISTINCT *,
        max(annee) FILTER (annee < annee_prediction AND ind_echec_ecriture_examen IN (0, 1))
            OVER (PARTITION BY sujet, id_client, annee_prediction, moment) AS validation_year
    FROM pupils
), splits AS (
    SELECT *, 'train' AS split_name FROM dated WHERE annee < annee_prediction
    UNION ALL SELECT *, 'test' FROM dated WHERE annee = annee_prediction
    UNION ALL SELECT *, 'subset_train' FROM dated WHERE annee < validation_year
    UNION ALL SELECT *, 'subset_test' FROM dated WHERE annee = validation_year
)
SELECT sujet, id_client, annee_prediction, moment, organisme, fiche, ecole, groupe_repere, annee, sexe, split_name,
    concat_ws('_', sujet, id_client, annee_prediction, moment, split_name, 'raw') AS dataset_name
FROM splits
