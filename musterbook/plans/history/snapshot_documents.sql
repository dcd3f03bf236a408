-- Every snapshot file with its shape, its dates and its list of elements.
WITH parsed AS (
    SELECT dashboard_id, file_name, CASE WHEN json_valid(content) THEN content ELSE 'null' END::JSON AS document
    FROM snapshot_file
), shaped AS (
    SELECT *, CASE WHEN json_type(document) = 'ARRAY' THEN 'bare'
                   WHEN json_type(document, '$.rows') = 'ARRAY' THEN 'wrapped'
                   ELSE 'unreadable' END AS shape
    FROM parsed
)
SELECT dashboard_id, file_name, shape,
       try_cast(regexp_extract(file_name, '^data_(\d{4}-\d\d-\d\d)\.json$', 1) AS DATE) AS file_day,
       CASE WHEN shape = 'wrapped'
            THEN try_cast(regexp_extract(document ->> '$.data_end', '^\d{4}-\d\d-\d\d$') AS DATE) END AS data_end,
       CASE shape WHEN 'bare' THEN json_extract(document, '$[*]')
                  WHEN 'wrapped' THEN json_extract(document, '$.rows[*]') END AS elements
FROM shaped
