ff AS (
    SELECT portfolio_id, row_no,
           last_value(c1 IGNORE NULLS) OVER (PARTITION BY portfolio_id ORDER BY row_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c1_filled,
           c6
    FROM addr_rows
),
blocks AS (
    SELECT portfolio_id, row_no, c1_filled AS mandate_id, c6
    FROM ff WHERE c1_filled IS NOT NULL AND c6 IS NOT NULL
)
