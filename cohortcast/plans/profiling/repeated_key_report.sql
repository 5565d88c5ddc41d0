-- Pupils with several rows in a cohort's school year.
WITH pupils AS (
    SELECT 'ERE4P' AS sujet, * FROM pupils_g4 UNION ALL BY NAME SELECT 'ERE6P' AS sujet, * FROM pupils_g6
)
SELECT sujet, id_client, annee_prediction, moment, organisme, fiche, annee,
    count(*) AS n_rows,
    count(DISTINCT [ecole, groupe_repere, sexe]) AS n_row_keys,
    count(DISTINCT ecole) AS n_schools,
    count(*) - count(DISTINCT [ecole, groupe_repere, sexe]) AS n_surplus
FROM pupils GROUP BY ALL HAVING n_rows > 1
