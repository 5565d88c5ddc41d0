-- Every distinct pupil row with the latest usable marking of its exam.
WITH pupils AS (
    SELECT 'ERE4P' AS sujet, * FROM pupils_g4 UNION ALL BY NAME SELECT 'ERE6P' AS sujet, * FROM pupils_g6
), markings AS (
    SELECT sujet, organisme, fiche, annee,
        if(isnan(resultat_examen), NULL, resultat_examen) AS mark,
        if(isnan(note_passage_examen_ecriture), NULL, note_passage_examen_ecriture) AS needed,
        (mark < needed)::INT AS outcome
    FROM exam_results
    QUALIFY row_number() OVER (PARTITION BY sujet, organisme, fiche, annee ORDER BY marked_at DESC, result_id DESC) = 1
        AND outcome IS NOT NULL
)
SELECT DISTINCT sujet, id_client, annee_prediction, moment, organisme, fiche, ecole, groupe_repere, annee, sexe,
    if(isnan(coalesce(mark, resultat_examen, res_examen)), NULL, coalesce(mark, resultat_examen, res_examen))
        AS exam_mark,
    if(isnan(coalesce(needed, note_passage_examen_ecriture)), NULL, coalesce(needed, note_passage_examen_ecriture))
        AS pass_mark,
    if(isnan(coalesce(outcome, p.ind_echec_ecriture_examen)), NULL, coalesce(outcome, p.ind_echec_ecriture_examen))
        AS ind_echec_ecriture_examen,
    CASE
        WHEN outcome IS NULL THEN 'untouched'
        WHEN outcome = p.ind_echec_ecriture_examen THEN 'confirmed'
        WHEN p.ind_echec_ecriture_examen IN (0, 1) THEN 'corrected'
        ELSE 'filled'
    END AS merge_action
FROM pupils p LEFT JOIN markings USING (sujet, organisme, fiche, annee)
