WITH {{> _model}},
{{> _tenant_key}},
watch AS (
    SELECT k.tenant_key, t.*,
           '<tr><td>' || replace(replace(replace(t.portfolio_id, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')
           || '</td><td>' || replace(replace(replace(t.mandate_id, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')
           || '</td><td>' || replace(replace(replace(t.lease_type, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')
           || '</td><td>' || replace(replace(replace(t.tenant, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')
           || '</td><td>' || replace(replace(replace(t.address, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')
           || '</td><td>' || strftime(t.end_date, '%d-%m-%Y') || '</td></tr>' AS line
    FROM typed_w t JOIN keyed k ON k.portfolio_id = t.portfolio_id AND k.row_no = t.row_no
    WHERE {{as_of}} >= t.notice
)
SELECT tenant_key, {{as_of}} AS as_of, {{sender}} AS sender, {{recipient}} AS recipient,
       {{subject}} AS subject,
       {{tenant_message_head}}
       || string_agg(line, '' ORDER BY end_date DESC, portfolio_id, mandate_id, lease_type, tenant, address)
       || {{tenant_message_tail}} AS html_body,
       count(*) AS n_leases, count(DISTINCT portfolio_id) AS n_portfolios
FROM watch GROUP BY tenant_key
