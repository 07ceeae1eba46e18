WITH {{> _model}}
SELECT portfolio_id, row_no, mandate_id, tenant, type_code, end_date FROM leases
