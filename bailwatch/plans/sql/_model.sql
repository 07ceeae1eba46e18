addr_rows AS (
    SELECT DISTINCT portfolio_id, row_no, c1, c6 FROM address_sheet
),
addr_w AS (
    SELECT portfolio_id, row_no,
           CASE WHEN contains(c1, 'Indicatif') OR contains(c1, 'Entré le') OR contains(c1, 'nan')
                THEN NULL ELSE c1 END AS c1,
           CASE WHEN contains(c6, 'Indicatif') OR contains(c6, 'Entré le') OR contains(c6, 'nan')
                THEN NULL ELSE c6 END AS c6
    FROM addr_rows
),
addr_i AS (
    SELECT portfolio_id, row_no,
           CASE WHEN contains(c1, 'Indicatif') OR contains(c1, 'Entré le') THEN NULL ELSE c1 END AS c1,
           CASE WHEN contains(c6, 'Indicatif') OR contains(c6, 'Entré le') THEN NULL ELSE c6 END AS c6
    FROM addr_rows
),
lines_w AS (
    SELECT portfolio_id, row_no, c6,
           last_value(c1 IGNORE NULLS) OVER (PARTITION BY portfolio_id ORDER BY row_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mandate_id
    FROM addr_w WHERE c6 IS NOT NULL
),
lines_i AS (
    SELECT portfolio_id, row_no, c6,
           last_value(c1 IGNORE NULLS) OVER (PARTITION BY portfolio_id ORDER BY row_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mandate_id
    FROM addr_i WHERE c6 IS NOT NULL
),
book_w AS (
    SELECT portfolio_id, mandate_id, string_agg(c6, ' ' ORDER BY row_no) AS address
    FROM lines_w WHERE mandate_id IS NOT NULL GROUP BY portfolio_id, mandate_id
),
book_i AS (
    SELECT portfolio_id, mandate_id, string_agg(c6, ' ' ORDER BY row_no) AS address
    FROM lines_i WHERE mandate_id IS NOT NULL GROUP BY portfolio_id, mandate_id
),
reg_rows AS (
    SELECT DISTINCT portfolio_id, row_no, c0, c3, c17, c19 FROM register_sheet
),
reg_filled AS (
    SELECT *,
           first_value(c3 IGNORE NULLS) OVER (PARTITION BY portfolio_id ORDER BY row_no
               ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS tenant,
           CASE WHEN regexp_full_match(c19, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN try_strptime(c19, '%d/%m/%Y')::DATE END AS parsed
    FROM reg_rows
),
bad_rows AS (
    SELECT * FROM reg_filled WHERE c0 IS NOT NULL AND c19 IS NOT NULL AND parsed IS NULL
),
rejected AS (
    SELECT DISTINCT portfolio_id FROM bad_rows
),
leases AS (
    SELECT portfolio_id, row_no, c0 AS mandate_id, tenant, c17 AS type_code, parsed AS end_date
    FROM reg_filled
    WHERE c0 IS NOT NULL AND c19 IS NOT NULL
      AND portfolio_id NOT IN (SELECT portfolio_id FROM rejected)
),
joined_w AS (
    SELECT l.portfolio_id, l.row_no, l.mandate_id, l.type_code, l.tenant, b.address, l.end_date
    FROM leases l JOIN book_w b ON l.portfolio_id = b.portfolio_id AND l.mandate_id = b.mandate_id
),
joined_i AS (
    SELECT l.portfolio_id, l.row_no, l.mandate_id, l.type_code, l.tenant, b.address, l.end_date
    FROM leases l JOIN book_i b ON l.portfolio_id = b.portfolio_id AND l.mandate_id = b.mandate_id
),
labels AS (
    SELECT * FROM (VALUES {{lease_type_values}}) AS t(code, label)
),
typed_w AS (
    SELECT j.*, COALESCE(lt.label, COALESCE(j.type_code, 'nan')) AS lease_type,
           j.end_date + CASE WHEN j.type_code IS NOT DISTINCT FROM '4' THEN 913 ELSE -243 END AS notice
    FROM joined_w j LEFT JOIN labels lt ON lt.code = COALESCE(j.type_code, 'nan')
),
typed_i AS (
    SELECT j.*, COALESCE(lt.label, j.type_code) AS lease_type,
           j.end_date + CASE WHEN j.type_code IS NOT DISTINCT FROM '4' THEN 913 ELSE -243 END AS notice
    FROM joined_i j LEFT JOIN labels lt ON lt.code = j.type_code
)
,
typed_iw AS (
    SELECT j.*, COALESCE(lt.label, j.type_code) AS lease_type,
           j.end_date + CASE WHEN j.type_code IS NOT DISTINCT FROM '4' THEN 913 ELSE -243 END AS notice
    FROM joined_w j LEFT JOIN labels lt ON lt.code = j.type_code
)
