WITH {{> _model}}
SELECT portfolio_id, date_trunc('month', end_date)::DATE AS month, count(*) AS n_leases,
       count(*) FILTER (WHERE type_code IS NOT DISTINCT FROM '4') AS n_commercial
FROM leases GROUP BY ALL
