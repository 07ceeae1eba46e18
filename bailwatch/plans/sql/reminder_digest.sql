WITH {{> _model}}, {{> _day_written}}, {{> _digest}}
SELECT portfolio_id, as_of, {{sender}} AS sender, {{recipient}} AS recipient, {{subject}} AS subject,
       html AS text_body, html AS html_body, has_due
FROM digest
