-- What publishing, promotion and withdrawal change in results that start empty.
WITH newest AS (
    SELECT
        struct_pack(sujet, id_client, annee_prediction, moment, organisme, fiche, ecole, groupe_repere, annee, sexe)
            AS k,
        replace(type_dataset, 'Staging', '') AS kind,
        type_dataset LIKE 'Staging%' AS is_staged,
        struct_pack(score_id, p := if(isnan(prediction_probabilite), NULL, prediction_probabilite)) AS score
    FROM risk_scores
    WHERE type_dataset IN ('Test', 'Prediction', 'StagingTest', 'StagingPrediction')
    QUALIFY row_number() OVER (PARTITION BY k, type_dataset ORDER BY scored_at DESC, score_id DESC) = 1
), kept AS (
    SELECT DISTINCT
        struct_pack(sujet, id_client, annee_prediction, moment, organisme, fiche, ecole, groupe_repere, annee, sexe)
            AS k
    FROM (
        SELECT 'ERE4P' AS sujet, * FROM pupils_g4
        QUALIFY annee = min(annee) OVER (PARTITION BY id_client, annee_prediction, moment, organisme, fiche)
        UNION ALL BY NAME
        SELECT 'ERE6P' AS sujet, * FROM pupils_g6 WHERE ind_doubleur_annee_courante IS DISTINCT FROM 1
    )
), sides AS (
    SELECT k, kind, any_value(score) FILTER (NOT is_staged) AS logged, any_value(score) FILTER (is_staged) AS staged
    FROM newest
    GROUP BY ALL
), changes AS (
    SELECT 1 AS release_no, k, kind, NULL AS earlier, logged AS later FROM sides WHERE logged IS NOT NULL
    UNION ALL
    SELECT 2, k, kind, logged, staged FROM sides WHERE staged IS NOT NULL
    UNION ALL
    SELECT 3, k, kind, coalesce(staged, logged), NULL FROM sides
    WHERE NOT EXISTS (FROM kept WHERE kept.k IS NOT DISTINCT FROM sides.k)
)
SELECT
    release_no, k.*, kind AS type_dataset,
    CASE WHEN earlier IS NULL THEN 'insert' WHEN later IS NULL THEN 'delete' ELSE 'update' END AS change_kind,
    earlier.score_id AS old_score_id, later.score_id AS new_score_id,
    earlier.p AS old_probability, later.p AS new_probability
FROM changes
