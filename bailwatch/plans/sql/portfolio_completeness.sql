WITH {{> _files}},
folders AS (SELECT DISTINCT portfolio_id FROM named),
kinds AS (
    SELECT portfolio_id, bool_or(kind = 'address') AS a, bool_or(kind = 'register') AS r
    FROM discovered GROUP BY 1
),
flags AS (
    SELECT f.portfolio_id, coalesce(k.a, FALSE) AS a, coalesce(k.r, FALSE) AS r
    FROM folders f LEFT JOIN kinds k ON k.portfolio_id = f.portfolio_id
)
SELECT portfolio_id,
       CASE WHEN NOT a AND NOT r THEN 'both' WHEN NOT a THEN 'address' ELSE 'register' END AS missing
FROM flags WHERE NOT (a AND r)
