SELECT portfolio_id, row_no, COALESCE(c17, 'nan') AS text FROM register_sheet
