WITH {{> _model}}
SELECT portfolio_id, row_no, mandate_id, c6 FROM lines_w WHERE mandate_id IS NOT NULL
