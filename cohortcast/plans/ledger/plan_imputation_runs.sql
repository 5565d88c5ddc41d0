-- The queue of nested 2020 runs.
SELECT plan_order, sujet, no_organisme, prediction_pour_annee, prediction_numero,
    concat_ws('_', 'TP', sujet, no_organisme, '2020', prediction_numero) AS experiment_name,
    concat_ws('_', sujet, no_organisme, prediction_pour_annee, prediction_numero, 'raw') AS dataset_name,
    row_number() OVER (PARTITION BY sujet ORDER BY plan_order) AS queue_no,
    queue_no <= 10 AS launch_now
FROM run_ledger WHERE prediction_pour_annee > '2020' AND tp_est_fait IS DISTINCT FROM '1'
