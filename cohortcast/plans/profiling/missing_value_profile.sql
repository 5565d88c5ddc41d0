-- Nulls and NaN per grade-6 cohort and column.
WITH cells AS (
    FROM (SELECT COLUMNS(*)::TEXT FROM pupils_g6)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (id_client, annee_prediction, moment))))
)
SELECT id_client, annee_prediction, moment, column_name, count(*) AS n_rows,
    count(*) FILTER (value IS NULL) AS n_null,
    count(*) FILTER (column_type = 'DOUBLE' AND isnan(TRY_CAST(value AS DOUBLE))) AS n_nan,
    n_null + n_nan > 0 AS any_missing,
    n_null + n_nan = n_rows AS all_missing
FROM cells JOIN (DESCRIBE pupils_g6) USING (column_name)
GROUP BY id_client, annee_prediction, moment, column_name
