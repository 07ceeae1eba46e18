WITH {{> _model}}
SELECT portfolio_id, row_no, end_date, strftime(end_date, '%d-%m-%Y') AS end_dash,
       strftime(end_date, '%d/%m/%Y') AS end_slash
FROM leases
