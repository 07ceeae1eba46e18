WITH {{> _model}}
SELECT portfolio_id, row_no, mandate_id, lease_type, notice AS entered_on
FROM typed_w
WHERE notice > {{first_day}} AND notice <= {{last_day}}
