-- The ledger with a fresh row for every configured cohort that it lacks.
WITH lacking AS (
    SELECT sujet, id_client AS no_organisme, annee AS prediction_pour_annee,
        unnest(['0', '1', '2']) AS prediction_numero
    FROM (SELECT *, unnest(['ERE4P', 'ERE6P']) AS sujet FROM client_config)
    EXCEPT
    SELECT sujet, no_organisme, prediction_pour_annee, prediction_numero FROM run_ledger
)
SELECT *, false AS is_new FROM run_ledger
UNION ALL
SELECT (SELECT coalesce(max(plan_order), 0) FROM run_ledger)
        + row_number() OVER (ORDER BY sujet, no_organisme, prediction_pour_annee, prediction_numero),
    *,
    '', '0', '', '0', '', '',
    '', '0', '', '0', '', '', '0',
    true
FROM lacking
