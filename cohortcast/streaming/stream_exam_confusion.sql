-- The confusion matrices once all exam marks have arrived.
WITH markings AS (
    SELECT sujet, organisme, fiche, annee,
        if(isnan(resultat_examen), NULL, resultat_examen) AS mark,
        if(isnan(note_passage_examen_ecriture), NULL, note_passage_examen_ecriture) AS needed,
        (mark < needed)::INT AS outcome
    FROM exam_results
    QUALIFY row_number() OVER (PARTITION BY sujet, organisme, fiche, annee ORDER BY marked_at DESC, result_id DESC) = 1
        AND outcome IS NOT NULL
), scores AS (
    SELECT *, (isfinite(prediction_probabilite) AND prediction_probabilite > 0.5) IS TRUE AS flagged
    FROM risk_scores WHERE type_dataset = 'Prediction'
)
SELECT sujet, id_client, annee_prediction, moment,
    count(*) FILTER (outcome = 0 AND NOT flagged) AS tn,
    count(*) FILTER (outcome = 0 AND flagged) AS fp,
    count(*) FILTER (outcome = 1 AND NOT flagged) AS fn,
    count(*) FILTER (outcome = 1 AND flagged) AS tp,
    fn / nullif(fn + tp, 0) AS score1
FROM scores JOIN markings USING (sujet, organisme, fiche, annee)
GROUP BY sujet, id_client, annee_prediction, moment
