WITH {{> _model}}, {{> _day_written}}, {{> _digest}}
SELECT portfolio_id, has_due, TRUE OR dayofmonth(as_of) = 1 OR has_due AS send FROM digest
