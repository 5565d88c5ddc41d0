-- Validation error rates by sex, first language and special needs, against the baseline group.
WITH pupils AS (
    SELECT 'ERE4P' AS sujet, * FROM pupils_g4 UNION ALL BY NAME SELECT 'ERE6P' AS sujet, * FROM pupils_g6
), members AS (
    SELECT s.*, (isfinite(prediction_probabilite) AND prediction_probabilite > 0.5) IS TRUE AS flagged,
        unnest(['sexe', 'ind_francophone', 'ind_ehdaa']) AS attribute_name,
        unnest([p.sexe, ind_francophone::TEXT, ind_ehdaa::TEXT]) AS group_value,
        unnest(['M', '1', '1']) AS baseline
    FROM risk_scores s JOIN (SELECT DISTINCT * FROM pupils) p
        ON (s.sujet, s.id_client, s.annee_prediction, s.moment, s.organisme, s.fiche, s.annee)
            = (p.sujet, p.id_client, p.annee_prediction, p.moment, p.organisme, p.fiche, p.annee)
        AND (s.ecole, s.groupe_repere, s.sexe) IS NOT DISTINCT FROM (p.ecole, p.groupe_repere, p.sexe)
    WHERE type_dataset = 'Test' AND s.ind_echec_ecriture_examen IN (0, 1)
), rates AS (
    SELECT sujet, id_client, annee_prediction, moment, attribute_name, group_value, baseline, count(*) AS n_rows,
        avg((NOT flagged)::INT) FILTER (ind_echec_ecriture_examen = 1) AS score1,
        avg(flagged::INT) FILTER (ind_echec_ecriture_examen = 0) AS fpr,
        avg(flagged::INT) AS score2
    FROM members GROUP BY ALL
)
SELECT * EXCLUDE (baseline),
    score1 - max(score1) FILTER (group_value = baseline) OVER peers AS score1_gap,
    fpr - max(fpr) FILTER (group_value = baseline) OVER peers AS fpr_gap,
    score2 - max(score2) FILTER (group_value = baseline) OVER peers AS score2_gap
FROM rates WINDOW peers AS (PARTITION BY sujet, id_client, annee_prediction, moment, attribute_name)
