WITH {{> _model}},
aged AS (
    SELECT portfolio_id, {{as_of}} - notice AS age FROM typed_w WHERE {{as_of}} >= notice
)
SELECT portfolio_id,
       CASE WHEN age <= 30 THEN '0-30' WHEN age <= 90 THEN '31-90'
            WHEN age <= 365 THEN '91-365' ELSE '>365' END AS bucket,
       count(*) AS n_leases
FROM aged GROUP BY ALL
