-- Pearson's correlation of every pair of grade-6 features and label, by moment.
WITH cells AS MATERIALIZED (
    SELECT * REPLACE (if(isnan(value), NULL, value) AS value)
    FROM (
        SELECT moment, row_number() OVER () AS row_no,
            COLUMNS('^(age_|nb_|imse_|ind_|repondant_|interdiction_|deces_|res_.*(final|etape|4e))')::DOUBLE
        FROM pupils_g6 WHERE annee < annee_prediction
    ) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (moment, row_no))))
)
SELECT moment, a.feature AS feature_a, b.feature AS feature_b,
    count(a.value + b.value) AS n_pairs,
    if(isnan(corr(a.value, b.value)), NULL, corr(a.value, b.value)) AS correlation
FROM cells a JOIN cells b USING (moment, row_no)
WHERE a.feature < b.feature GROUP BY ALL
