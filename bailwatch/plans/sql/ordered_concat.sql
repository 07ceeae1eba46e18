WITH {{> _model}}, {{> _fills}}
SELECT portfolio_id, mandate_id, string_agg(c6, ' ' ORDER BY row_no) AS lines,
       count(*) AS n_lines
FROM blocks GROUP BY portfolio_id, mandate_id
