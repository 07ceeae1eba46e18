WITH {{> _model}}, {{> _day_written}}, {{> _digest}}
SELECT portfolio_id, watch_html AS html, n_watch AS n_rows FROM digest
