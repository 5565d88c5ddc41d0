-- The valid records of the newest grade-4 deliveries. Names and types are taken from the pupil table.
WITH declared AS (
    SELECT list(column_name) AS names, list(column_type) AS types FROM (DESCRIBE pupils_g4)
), parsed AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda f: if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
    ) AS fields
    FROM incoming_lines
    WHERE starts_with(split_part(file_path, '/', -1), 'ERE4P_') AND ends_with(file_path, '_raw.csv')
    QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY file_path)
), accepted AS (
    SELECT r.file_path, to_json(map(names, list_transform(r.fields, lambda f, i: CASE types[i]
        WHEN 'BIGINT' THEN to_json(TRY_CAST(f AS BIGINT))
        WHEN 'DOUBLE' THEN to_json(if(f = 'NaN', NULL, TRY_CAST(f AS DOUBLE)))
        ELSE to_json(nullif(f, ''))
    END))) AS record
    FROM parsed r
    JOIN parsed h ON h.delivery_id = r.delivery_id AND h.line_no = 1
    JOIN declared ON h.line_text = array_to_string(names, ',')
    WHERE len(r.fields) = len(names) AND list_bool_and(list_transform(r.fields, lambda f, i: CASE types[i]
        WHEN 'BIGINT' THEN regexp_full_match(f, '-?[0-9]{1,18}')
        WHEN 'DOUBLE' THEN f IN ('', 'NaN') OR regexp_full_match(f, '-?[0-9]+(\.[0-9]+)?')
        ELSE i > 6 OR f != ''
    END))
)
SELECT file_path, unnest(cast_to_type(record, (SELECT p FROM pupils_g4 p LIMIT 1))) FROM accepted
