WITH {{> _model}}
SELECT portfolio_id, row_no, mandate_id, type_code, tenant, address, end_date
FROM joined_w
WHERE NOT (type_code IS NOT DISTINCT FROM '4' AND {{as_of}} < end_date + 913)
