WITH {{> _model}}
SELECT b.portfolio_id, b.mandate_id, b.address
FROM book_w b
WHERE NOT EXISTS (SELECT 1 FROM leases l
                  WHERE l.portfolio_id = b.portfolio_id AND l.mandate_id = b.mandate_id)
  AND b.portfolio_id NOT IN (SELECT portfolio_id FROM rejected)
