WITH {{> _model}}, {{> _day_written}}, {{> _digest}}
SELECT portfolio_id, has_due, n_due FROM digest
