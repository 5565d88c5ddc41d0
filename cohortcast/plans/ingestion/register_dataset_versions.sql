-- The catalogue after registering every delivery.
WITH deliveries AS (
    SELECT split_part(file_path, '/', -1)[:-5] AS dataset_name, delivery_id, delivered_at,
        max(line_text) FILTER (line_no = 1) AS header,
        count(*) FILTER (line_no > 1 AND line_text != '') AS n_rows
    FROM incoming_lines WHERE ends_with(file_path, '.csv') GROUP BY ALL
)
SELECT dataset_name,
    (row_number() OVER (PARTITION BY dataset_name ORDER BY delivery_id))::INT AS version_no,
    delivery_id, delivered_at,
    delivery_id = max(delivery_id) OVER (PARTITION BY dataset_name) AS is_latest,
    len(regexp_extract_all(',' || header, ',("(?:[^"]|"")*"|[^,]*)', 1))::INT AS n_columns,
    n_rows
FROM deliveries
