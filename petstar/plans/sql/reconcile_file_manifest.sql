-- Delivery notices against received files.
SELECT
    coalesce(m.file_name, l.file_name) AS file_name,
    CAST(coalesce(m.notices, 0) AS BIGINT) AS notices,
    m.declared_rows,
    CAST(coalesce(l.loaded_rows, 0) AS BIGINT) AS loaded_rows,
    CASE
        WHEN coalesce(m.notices, 0) > 0 AND coalesce(l.loaded_rows, 0) = 0 THEN 'missing'
        WHEN coalesce(m.notices, 0) = 0 THEN 'unannounced'
        WHEN m.declared_rows = coalesce(l.loaded_rows, 0) THEN 'ok'
        ELSE 'mismatch'
    END AS status
FROM (
    SELECT file_name, count(*) AS notices, CAST(arg_max(declared_rows, (landed_at, notice_id)) AS BIGINT) AS declared_rows
    FROM file_manifest GROUP BY file_name
) m
FULL OUTER JOIN (
    SELECT source_file AS file_name, count(*) AS loaded_rows FROM pet_sale_rows GROUP BY source_file
) l ON m.file_name = l.file_name
