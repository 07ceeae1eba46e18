WITH {{> _model}}
SELECT portfolio_id, mandate_id, lease_type, tenant, address, end_date,
       CAST(row_number() OVER (PARTITION BY portfolio_id
            ORDER BY end_date DESC, mandate_id ASC NULLS FIRST, lease_type ASC NULLS FIRST,
                     tenant ASC NULLS FIRST, address ASC NULLS FIRST) AS INTEGER) AS rank
FROM typed_w WHERE {{as_of}} >= notice
