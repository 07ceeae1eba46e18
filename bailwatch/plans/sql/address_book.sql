WITH {{> _model}}
SELECT portfolio_id, mandate_id, address FROM book_w
