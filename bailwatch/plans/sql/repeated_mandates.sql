WITH {{> _model}}
SELECT portfolio_id, mandate_id, count(*) AS n_leases, min(end_date) AS first_end,
       max(end_date) AS last_end
FROM leases GROUP BY portfolio_id, mandate_id HAVING count(*) >= 2
