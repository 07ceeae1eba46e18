WITH {{> _model}}
SELECT portfolio_id, row_no, mandate_id, type_code, tenant, address, end_date
FROM typed_w
WHERE end_date = {{as_of}} OR notice = {{as_of}}
