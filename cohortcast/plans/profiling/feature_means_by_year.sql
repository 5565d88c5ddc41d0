-- Count and mean of each grade-6 feature by cohort and school year.
WITH cells AS (
    SELECT * REPLACE (if(isnan(value), NULL, value) AS value)
    FROM (
        SELECT id_client, annee_prediction, moment, annee,
            COLUMNS('^(age_|nb_|imse_|ind_|repondant_|interdiction_|deces_|res_.*(final|etape|4e))')::DOUBLE
        FROM pupils_g6
    ) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (id_client, annee_prediction, moment, annee))))
)
SELECT id_client, annee_prediction, moment, annee, feature,
    count(*) AS n_rows, count(value) AS n_values, avg(value) AS mean_value
FROM cells WHERE feature != 'ind_echec_ecriture_examen' GROUP BY ALL
