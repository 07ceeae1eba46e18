WITH {{> _model}},
events AS (
    SELECT portfolio_id, row_no, 'notice' AS event, notice AS event_date, mandate_id,
           lease_type, tenant, address FROM typed_iw
    UNION ALL
    SELECT portfolio_id, row_no, 'end', end_date, mandate_id, lease_type, tenant, address
    FROM typed_iw
)
SELECT * FROM events
WHERE event_date > {{as_of}} AND event_date <= {{as_of}} + 60
