WITH {{> _model}}
SELECT portfolio_id, min(row_no) AS first_row_no, arg_min(c19, row_no) AS bad_value,
       count(*) AS n_bad
FROM bad_rows GROUP BY portfolio_id
