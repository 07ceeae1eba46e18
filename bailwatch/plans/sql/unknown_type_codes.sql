WITH {{> _model}}
SELECT portfolio_id, type_code, count(*) AS n_leases
FROM leases
WHERE type_code IS NULL OR type_code NOT IN (SELECT code FROM labels)
GROUP BY portfolio_id, type_code
