WITH {{> _model}}
SELECT portfolio_id, row_no, c19, parsed IS NOT NULL AS valid, parsed AS end_date
FROM reg_filled WHERE c0 IS NOT NULL AND c19 IS NOT NULL
