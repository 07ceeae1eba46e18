WITH {{> _model}}
SELECT portfolio_id, row_no, c6, mandate_id FROM lines_i WHERE contains(c6, 'nan')
