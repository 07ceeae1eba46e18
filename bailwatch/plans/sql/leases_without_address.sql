WITH {{> _model}}
SELECT l.portfolio_id, l.row_no, l.mandate_id, l.tenant, l.type_code, l.end_date
FROM leases l
WHERE NOT EXISTS (SELECT 1 FROM book_w b
                  WHERE b.portfolio_id = l.portfolio_id AND b.mandate_id = l.mandate_id)
