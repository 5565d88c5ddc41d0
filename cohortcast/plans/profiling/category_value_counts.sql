-- Rows and failure rate of each value of the grade-6 text attributes.
WITH cells AS (
    FROM pupils_g6 UNPIVOT INCLUDE NULLS (attribute_value FOR attribute_name IN (
        sexe, scolarite_pere, scolarite_mere, lieu_naissance, categorie_linguistique, statut_generation
    ))
)
SELECT id_client, annee_prediction, moment, attribute_name, attribute_value, count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY id_client, annee_prediction, moment, attribute_name) AS row_share,
    avg(if(isnan(ind_echec_ecriture_examen), NULL, ind_echec_ecriture_examen)) AS failure_rate
FROM cells GROUP BY id_client, annee_prediction, moment, attribute_name, attribute_value
