WITH {{> _model}}
SELECT portfolio_id, row_no, type_code, end_date,
       end_date + CASE WHEN type_code IS NOT DISTINCT FROM '4' THEN 913 ELSE -243 END AS notice_date
FROM leases
