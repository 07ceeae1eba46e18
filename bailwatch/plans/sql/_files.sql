named AS (
    SELECT path, modification_time, length,
           regexp_extract(path, '([^/\\]*)$', 1) AS name,
           regexp_extract(path, '([^/\\]*)[/\\][^/\\]*$', 1) AS portfolio_id
    FROM workbook_files
),
classified AS (
    SELECT portfolio_id,
           CASE WHEN NOT (lower(name) LIKE '%.xlsx' AND NOT starts_with(name, '~$')) THEN NULL
                WHEN contains(lower(name), 'adresse') THEN 'address'
                WHEN contains(lower(name), 'tuation') THEN 'register' END AS kind,
           path, modification_time, length
    FROM named
),
discovered AS (
    SELECT * FROM classified WHERE kind IS NOT NULL
),
chosen AS (
    SELECT portfolio_id, kind, min(path) AS path FROM discovered GROUP BY 1, 2
)
