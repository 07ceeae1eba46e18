WITH a AS (
    SELECT portfolio_id, row_no, count(*) AS copies FROM address_sheet GROUP BY ALL
), r AS (
    SELECT portfolio_id, row_no, count(*) AS copies FROM register_sheet GROUP BY ALL
)
SELECT 'address' AS sheet, portfolio_id, sum(copies)::BIGINT AS n_stored, count(*) AS n_distinct,
       count(*) FILTER (WHERE copies > 1) AS n_repeated
FROM a GROUP BY portfolio_id HAVING count(*) FILTER (WHERE copies > 1) > 0
UNION ALL
SELECT 'register', portfolio_id, sum(copies)::BIGINT, count(*),
       count(*) FILTER (WHERE copies > 1)
FROM r GROUP BY portfolio_id HAVING count(*) FILTER (WHERE copies > 1) > 0
