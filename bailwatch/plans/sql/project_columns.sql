WITH {{> _model}}
SELECT portfolio_id, mandate_id, type_code, tenant, address, end_date FROM joined_w
