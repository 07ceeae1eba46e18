WITH {{> _model}}
SELECT portfolio_id, mandate_id, lease_type, tenant, address, end_date
FROM typed_w
WHERE {{as_of}} >= notice
  AND lease_type <> '4'
  AND (end_date = {{as_of}} OR end_date - 243 = {{as_of}})
