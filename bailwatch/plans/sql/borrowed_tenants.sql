WITH {{> _model}},
nexts AS (
    SELECT *,
           first_value(CASE WHEN c3 IS NOT NULL THEN row_no END IGNORE NULLS) OVER (
               PARTITION BY portfolio_id ORDER BY row_no
               ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS source_row_no,
           first_value(CASE WHEN c0 IS NOT NULL THEN row_no END IGNORE NULLS) OVER (
               PARTITION BY portfolio_id ORDER BY row_no
               ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_key_row
    FROM reg_filled
)
SELECT portfolio_id, row_no, c0 AS mandate_id, tenant, source_row_no
FROM nexts
WHERE c0 IS NOT NULL AND c19 IS NOT NULL AND c3 IS NULL
  AND portfolio_id NOT IN (SELECT portfolio_id FROM rejected)
  AND source_row_no IS NOT NULL AND next_key_row <= source_row_no
