-- Pupils who failed despite a passing writing mark and were not flagged.
WITH pupils AS (
    SELECT 'ERE4P' AS sujet, *, resultat_examen AS exam_mark,
        [resultat_final_3e_ecrire, resultat_ecriture_etape_1_4e_annee, resultat_ecriture_etape_2_4e_annee] AS marks
    FROM pupils_g4
    UNION ALL BY NAME
    SELECT 'ERE6P' AS sujet, *, res_examen AS exam_mark,
        [res_final_5e_ecrire, res_etape_1_ecrire, res_etape_2_ecrire] AS marks
    FROM pupils_g6
), marked AS (
    SELECT sujet, id_client, annee_prediction, moment, organisme, fiche, ecole, groupe_repere, annee, sexe,
        if(isnan(ind_echec_ecriture_examen), NULL, ind_echec_ecriture_examen) AS label,
        if(isnan(exam_mark), NULL, exam_mark) AS exam_mark,
        CASE
            WHEN moment = '2' AND count(if(isnan(marks[3]), NULL, marks[3])) OVER cohort > 0 THEN 3
            WHEN moment != '0' AND count(if(isnan(marks[2]), NULL, marks[2])) OVER cohort > 0 THEN 2
            ELSE 1
        END AS mark_no,
        if(isnan(marks[mark_no]), NULL, marks[mark_no]) AS writing_mark
    FROM pupils WINDOW cohort AS (PARTITION BY sujet, id_client, annee_prediction, moment)
), latest AS (
    SELECT * REPLACE (if(isnan(prediction_probabilite), NULL, prediction_probabilite) AS prediction_probabilite)
    FROM risk_scores WHERE type_dataset = 'Prediction'
    QUALIFY row_number() OVER (
        PARTITION BY sujet, id_client, annee_prediction, moment, organisme, fiche, ecole, groupe_repere, annee, sexe,
        type_dataset
        ORDER BY scored_at DESC, score_id DESC
    ) = 1
)
SELECT p.* EXCLUDE (label, exam_mark, mark_no), if(writing_mark <= 73, 2, 3) AS zone_no, exam_mark,
    prediction_probabilite
FROM (SELECT DISTINCT * FROM marked) p JOIN latest s
    ON (s.sujet, s.id_client, s.annee_prediction, s.moment, s.organisme, s.fiche, s.annee)
        = (p.sujet, p.id_client, p.annee_prediction, p.moment, p.organisme, p.fiche, p.annee)
    AND (s.ecole, s.groupe_repere, s.sexe) IS NOT DISTINCT FROM (p.ecole, p.groupe_repere, p.sexe)
WHERE label = 1 AND writing_mark > 59 AND writing_mark <= 100 AND coalesce(prediction_probabilite, 0) <= 0.5
