-- Errors of each latest grade-4 model on its labelled target rows, at 51 thresholds.
WITH models AS (
    FROM stored_models WHERE sujet = 'ERE4P'
    QUALIFY row_number() OVER (
        PARTITION BY sujet, id_client, annee_prediction, moment ORDER BY trained_at DESC, model_id DESC
    ) = 1
), terms AS (
    SELECT model_id, generate_subscripts(terms, 1)::INT AS term_no, unnest(terms, recursive := true) FROM models
), targets AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no FROM pupils_g4 WHERE annee = annee_prediction
), cells AS (
    UNPIVOT (
        SELECT COLUMNS(* EXCLUDE (
            id_client, annee_prediction, moment, organisme, fiche, ecole, groupe_repere, annee, sexe,
            ind_echec_ecriture_examen, note_passage_examen_ecriture, resultat_examen
        ))::DOUBLE
        FROM targets
    ) ON COLUMNS(* EXCLUDE (row_no)) INTO NAME feature VALUE value
), log_odds AS (
    SELECT row_no, model_id, coalesce(if(isnan(decision_threshold), NULL, decision_threshold), 0.5) AS cut_off,
        any_value(intercept) + coalesce(
            sum(weight * (value - centre) / if(spread = 0, 1, spread))
                FILTER (NOT isnan(weight + value + centre + spread)),
            0
        ) AS z
    FROM targets JOIN models USING (id_client, annee_prediction, moment)
    LEFT JOIN terms USING (model_id)
    LEFT JOIN cells USING (row_no, feature)
    GROUP BY ALL
), scored AS (
    SELECT *, 1 / (1 + exp(-z)) AS prediction_probabilite FROM targets JOIN log_odds USING (row_no)
), steps AS (
    SELECT *, unnest(range(51))::INT AS step_no FROM scored
    WHERE ind_echec_ecriture_examen IN (0, 1)
), decisions AS (
    SELECT *, step_no * 0.02::DOUBLE AS threshold,
        (isfinite(prediction_probabilite) AND prediction_probabilite > threshold) IS TRUE AS flagged
    FROM steps
), sweep AS (
    SELECT id_client, annee_prediction, moment, model_id, step_no, threshold,
        count(*) FILTER (ind_echec_ecriture_examen = 0 AND NOT flagged) AS tn,
        count(*) FILTER (ind_echec_ecriture_examen = 0 AND flagged) AS fp,
        count(*) FILTER (ind_echec_ecriture_examen = 1 AND NOT flagged) AS fn,
        count(*) FILTER (ind_echec_ecriture_examen = 1 AND flagged) AS tp
    FROM decisions GROUP BY ALL
)
SELECT id_client, annee_prediction, moment, step_no, model_id, threshold, tn, fp, fn, tp,
    fn / nullif(fn + tp, 0) AS score1,
    (fp + tp) / (tn + fp + fn + tp) AS score2,
    (3 * score1) ** 2 + score2 ** 2 AS score_pondere,
    coalesce((tp * tn - fp * fn) / nullif(sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)), 0), 0) AS mcc
FROM sweep
