WITH {{> _model}},
stored AS (
    SELECT portfolio_id, count(*) AS n_rows FROM register_sheet GROUP BY portfolio_id
),
per AS (
    SELECT portfolio_id, count(*) AS n_distinct,
           count(*) FILTER (WHERE c19 IS NULL) AS n_no_date,
           count(*) FILTER (WHERE c19 IS NOT NULL AND c0 IS NULL) AS n_no_key,
           count(*) FILTER (WHERE c0 IS NOT NULL AND c19 IS NOT NULL AND parsed IS NULL) AS n_bad_date,
           count(*) FILTER (WHERE c0 IS NOT NULL AND c19 IS NOT NULL) AS n_keyed
    FROM reg_filled GROUP BY portfolio_id
),
lost AS (
    SELECT l.portfolio_id, count(*) AS n FROM leases l
    WHERE NOT EXISTS (SELECT 1 FROM book_w b
                      WHERE b.portfolio_id = l.portfolio_id AND b.mandate_id = l.mandate_id)
    GROUP BY l.portfolio_id
)
SELECT s.portfolio_id, s.n_rows, s.n_rows - p.n_distinct AS n_repeats, p.n_no_date, p.n_no_key,
       p.n_bad_date, CASE WHEN p.n_bad_date > 0 THEN 0 ELSE p.n_keyed END AS n_leases,
       COALESCE(lost.n, 0) AS n_no_address, p.n_bad_date > 0 AS rejected
FROM stored s JOIN per p ON p.portfolio_id = s.portfolio_id
LEFT JOIN lost ON lost.portfolio_id = s.portfolio_id
