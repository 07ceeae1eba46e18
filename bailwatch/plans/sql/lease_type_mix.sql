WITH {{> _model}}
SELECT l.portfolio_id, COALESCE(lt.label, COALESCE(l.type_code, 'nan')) AS lease_type,
       count(*) AS n_leases, count(*) FILTER (WHERE l.end_date >= {{as_of}}) AS n_running
FROM leases l LEFT JOIN labels lt ON lt.code = COALESCE(l.type_code, 'nan')
GROUP BY 1, 2
