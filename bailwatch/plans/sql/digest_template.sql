WITH {{> _model}}, {{> _day_written}}, {{> _digest}}
SELECT portfolio_id, as_of, html AS text_body, has_due FROM digest
