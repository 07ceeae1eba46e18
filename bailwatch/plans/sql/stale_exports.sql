WITH {{> _model}},
entered AS (
    SELECT p.portfolio_id, count(*) AS n
    FROM provenance p JOIN typed_w t USING (portfolio_id)
    WHERE t.notice > p.source_date AND t.notice <= {{as_of}}
    GROUP BY 1
)
SELECT p.portfolio_id, p.source_path, p.source_date, {{as_of}} - p.source_date AS age,
       coalesce(e.n, 0) AS n_entered
FROM provenance p LEFT JOIN entered e USING (portfolio_id)
WHERE {{as_of}} - p.source_date > {{max_age}}
