-- What the extract of each planned cohort holds.
WITH pupils AS (
    SELECT 'ERE4P' AS sujet, * FROM pupils_g4 UNION ALL BY NAME SELECT 'ERE6P' AS sujet, * FROM pupils_g6
), datasets AS (
    SELECT sujet, id_client AS no_organisme, annee_prediction AS prediction_pour_annee, moment AS prediction_numero,
        count(*) AS n, count(*) FILTER (annee = annee_prediction) AS n_targets,
        min(annee) AS first_annee, max(annee) AS last_annee
    FROM pupils GROUP BY ALL
)
SELECT plan_order, concat_ws('_', sujet, no_organisme, prediction_pour_annee, prediction_numero, 'raw') AS dataset_name,
    n IS NOT NULL AS is_found, coalesce(n, 0) AS n_rows, coalesce(n_targets, 0) AS n_target_rows,
    first_annee, last_annee
FROM run_ledger LEFT JOIN datasets USING (sujet, no_organisme, prediction_pour_annee, prediction_numero)
