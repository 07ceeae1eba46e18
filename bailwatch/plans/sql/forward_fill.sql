WITH {{> _model}}, {{> _fills}}
SELECT portfolio_id, row_no, c1_filled, c6 FROM ff
