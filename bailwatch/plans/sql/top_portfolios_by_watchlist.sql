WITH {{> _model}},
sizes AS (
    SELECT portfolio_id, count(*) AS n_watch FROM typed_w WHERE {{as_of}} >= notice GROUP BY 1
)
SELECT portfolio_id, n_watch, rank FROM (
    SELECT portfolio_id, n_watch,
           CAST(row_number() OVER (ORDER BY n_watch DESC, portfolio_id) AS INTEGER) AS rank
    FROM sizes
) WHERE rank <= {{k}}
