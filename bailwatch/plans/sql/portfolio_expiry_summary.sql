WITH {{> _model}},
due AS (
    SELECT portfolio_id, count(*) AS n FROM typed_i
    WHERE end_date = {{as_of}} OR notice = {{as_of}} GROUP BY portfolio_id
)
SELECT t.portfolio_id, count(*) AS n_leases,
       count(*) FILTER (WHERE {{as_of}} >= t.notice) AS n_watch,
       count(*) FILTER (WHERE t.end_date < {{as_of}}) AS n_expired,
       COALESCE(any_value(due.n), 0) AS n_due,
       count(*) FILTER (WHERE t.type_code IS NOT DISTINCT FROM '4') AS n_commercial,
       min(t.end_date) FILTER (WHERE t.end_date >= {{as_of}}) AS next_end
FROM typed_w t LEFT JOIN due ON due.portfolio_id = t.portfolio_id
GROUP BY t.portfolio_id
