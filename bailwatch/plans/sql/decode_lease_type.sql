WITH {{> _model}}
SELECT r.portfolio_id, r.row_no, r.c17, COALESCE(lt.label, r.c17) AS lease_type
FROM reg_rows r LEFT JOIN labels lt ON lt.code = r.c17
WHERE r.c0 IS NOT NULL
