WITH {{> _model}},
{{> _tenant_key}},
watch AS (
    SELECT portfolio_id, row_no FROM typed_w WHERE {{as_of}} >= notice
)
SELECT k.tenant_key, count(*) AS n_leases, count(DISTINCT k.portfolio_id) AS n_portfolios,
       count(w.row_no) AS n_watch, min(k.tenant) AS first_spelling
FROM keyed k LEFT JOIN watch w ON w.portfolio_id = k.portfolio_id AND w.row_no = k.row_no
GROUP BY 1
