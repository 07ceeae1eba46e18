WITH exports AS (
    SELECT portfolio_id, export_date,
           lag(export_date) OVER (PARTITION BY portfolio_id ORDER BY export_date) AS old_date
    FROM (SELECT DISTINCT portfolio_id, export_date FROM address_exports)
),
sheet_rows AS (
    SELECT DISTINCT portfolio_id, export_date, row_no,
           CASE WHEN NOT regexp_matches(c1, 'Indicatif|Entré le|nan') THEN c1 END AS c1,
           CASE WHEN NOT regexp_matches(c6, 'Indicatif|Entré le|nan') THEN c6 END AS c6
    FROM address_exports
    WHERE NOT coalesce(regexp_full_match(c6, 'Edité le [0-9]{2}/[0-9]{2}/[0-9]{4} - Page [0-9]+'), FALSE)
),
lines AS (
    SELECT portfolio_id, export_date, row_no, c6,
           last_value(c1 IGNORE NULLS) OVER (PARTITION BY portfolio_id, export_date ORDER BY row_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mandate_id
    FROM sheet_rows WHERE c6 IS NOT NULL
),
book AS (
    SELECT portfolio_id, export_date, mandate_id, string_agg(c6, ' ' ORDER BY row_no) AS address
    FROM lines WHERE mandate_id IS NOT NULL GROUP BY 1, 2, 3
),
keyed AS (
    SELECT *, lower(trim(regexp_replace(nfc_normalize(address),
                 '[\s\x{000B}\x{001C}-\x{001F}\x{0085}\p{Z}]+', ' ', 'g'), ' ')) AS address_key
    FROM book
)
SELECT n.portfolio_id, n.mandate_id, e.old_date, n.export_date AS new_date,
       o.address AS old_address, n.address AS new_address
FROM keyed n
JOIN exports e ON e.portfolio_id = n.portfolio_id AND e.export_date = n.export_date
JOIN keyed o ON o.portfolio_id = n.portfolio_id AND o.mandate_id = n.mandate_id AND o.export_date = e.old_date
WHERE o.address_key <> n.address_key
