SELECT portfolio_id, row_no, c0, c3, c17, c19 FROM register_sheet
WHERE c0 IS NOT NULL AND c19 IS NOT NULL
