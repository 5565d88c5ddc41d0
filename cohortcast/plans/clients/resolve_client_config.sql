-- The least stored value of each setting, or its default, for every planned client and year.
WITH planned AS (SELECT DISTINCT no_organisme AS id_client, prediction_pour_annee AS annee FROM run_ledger)
SELECT id_client, annee, count(c.id_client) AS n_config_rows,
    coalesce(min(cut_off_prediction), 50) AS cut_off_prediction,
    coalesce(min(score_fnr), 25) AS score_fnr,
    coalesce(min(score_tpe), 35) AS score_tpe,
    coalesce(min(date_prevu_1ere_prediction), (annee || '-09-01 00:00:00+00')::TIMESTAMPTZ)
        AS date_prevu_1ere_prediction,
    coalesce(min(date_prevu_2e_prediction), (annee || '-12-15 00:00:00+00')::TIMESTAMPTZ)
        AS date_prevu_2e_prediction,
    coalesce(min(date_prevu_3e_prediction), ((annee::INT + 1) || '-04-15 00:00:00+00')::TIMESTAMPTZ)
        AS date_prevu_3e_prediction
FROM planned LEFT JOIN client_config c USING (id_client, annee)
GROUP BY id_client, annee
