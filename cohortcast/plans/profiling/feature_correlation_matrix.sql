-- Pearson's correlation of every pair of grade-4 features and label, by cohort.
WITH cells AS MATERIALIZED (
    SELECT * REPLACE (if(isnan(value), NULL, value) AS value)
    FROM (
        SELECT id_client, annee_prediction, moment, row_number() OVER () AS row_no,
            COLUMNS('^(age_|nb_|ind_|resultat_.*(3e|etape))')::DOUBLE
        FROM pupils_g4 WHERE annee < annee_prediction
    ) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (id_client, annee_prediction, moment, row_no))))
)
SELECT id_client, annee_prediction, moment, a.feature AS feature_a, b.feature AS feature_b,
    count(a.value + b.value) AS n_pairs,
    if(isnan(corr(a.value, b.value)), NULL, corr(a.value, b.value)) AS correlation
FROM cells a JOIN cells b USING (id_client, annee_prediction, moment, row_no)
WHERE a.feature < b.feature GROUP BY ALL
