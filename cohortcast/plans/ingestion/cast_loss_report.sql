-- Delivered fields of each declared numeric column, by what a cast makes of them.
WITH declared AS (
    SELECT 'ERE4P' AS sujet, column_name, lower(column_type) AS declared_type FROM (DESCRIBE pupils_g4)
    UNION ALL
    SELECT 'ERE6P', column_name, lower(column_type) FROM (DESCRIBE pupils_g6)
), parsed AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda f: if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
    ) AS fields
    FROM incoming_lines
    WHERE ends_with(file_path, '_raw.csv')
), cells AS (
    SELECT split_part(split_part(r.file_path, '/', -1), '_', 1) AS sujet, r.delivery_id,
        unnest(h.fields) AS column_name, unnest(r.fields) AS field
    FROM parsed r JOIN parsed h ON h.delivery_id = r.delivery_id AND h.line_no = 1
    WHERE r.line_text NOT IN ('', h.line_text) AND len(r.fields) = len(h.fields)
), outcomes AS (
    SELECT *,
        CASE
            WHEN field IN ('', 'NaN') THEN 'missing'
            WHEN declared_type = 'bigint' AND regexp_full_match(field, '-?[0-9]{1,18}') THEN 'cast'
            WHEN declared_type = 'double' AND regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?') THEN 'cast'
            WHEN field IS NOT NULL THEN 'lost'
        END AS outcome
    FROM declared LEFT JOIN cells USING (sujet, column_name) WHERE declared_type != 'varchar'
)
SELECT sujet, column_name, declared_type,
    count(*) FILTER (outcome = 'missing') AS n_missing,
    count(*) FILTER (outcome = 'cast') AS n_cast,
    count(*) FILTER (outcome = 'lost') AS n_lost,
    count(DISTINCT delivery_id) FILTER (outcome = 'lost') AS n_deliveries_hit
FROM outcomes GROUP BY ALL
