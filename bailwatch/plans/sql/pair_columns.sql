WITH {{> _model}}
SELECT portfolio_id, row_no, c1, c6 FROM addr_w WHERE c6 IS NOT NULL
