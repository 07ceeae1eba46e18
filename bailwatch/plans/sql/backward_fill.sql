WITH {{> _model}}
SELECT portfolio_id, row_no, c0, tenant AS c3_filled FROM reg_filled
