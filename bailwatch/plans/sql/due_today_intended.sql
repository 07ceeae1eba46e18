WITH {{> _model}}
SELECT portfolio_id, mandate_id, lease_type, tenant, address, end_date
FROM typed_i
WHERE end_date = {{as_of}} OR notice = {{as_of}}
