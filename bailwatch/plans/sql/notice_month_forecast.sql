WITH {{> _model}}
SELECT portfolio_id, CAST(date_trunc('month', notice) AS DATE) AS month, count(*) AS n_notices,
       count(*) FILTER (WHERE type_code IS NOT DISTINCT FROM '4') AS n_commercial
FROM typed_w
WHERE notice > {{as_of}} AND notice <= {{as_of}} + INTERVAL 12 MONTH
GROUP BY 1, 2
