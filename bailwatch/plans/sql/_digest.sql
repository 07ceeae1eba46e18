due_tr AS (
    SELECT portfolio_id, as_of, end_date, mandate_id, lease_type, tenant, address,
           '<tr><td>'
           || COALESCE(replace(replace(replace(mandate_id, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), 'NaN')
           || '</td><td>'
           || COALESCE(replace(replace(replace(lease_type, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), 'NaN')
           || '</td><td>'
           || COALESCE(replace(replace(replace(tenant, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), 'NaN')
           || '</td><td>'
           || COALESCE(replace(replace(replace(address, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), 'NaN')
           || '</td><td>' || strftime(end_date, '%Y-%m-%d') || '</td></tr>' AS tr
    FROM due_src
),
watch_tr AS (
    SELECT portfolio_id, as_of, end_date, mandate_id, lease_type, tenant, address,
           '<tr><td>'
           || COALESCE(replace(replace(replace(mandate_id, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), 'NaN')
           || '</td><td>'
           || COALESCE(replace(replace(replace(lease_type, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), 'NaN')
           || '</td><td>'
           || COALESCE(replace(replace(replace(tenant, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), 'NaN')
           || '</td><td>'
           || COALESCE(replace(replace(replace(address, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), 'NaN')
           || '</td><td>' || strftime(end_date, '%d-%m-%Y') || '</td></tr>' AS tr
    FROM watch_src
),
due_t AS (
    SELECT portfolio_id, as_of,
           string_agg(tr, '' ORDER BY end_date DESC, mandate_id ASC NULLS FIRST,
                      lease_type ASC NULLS FIRST, tenant ASC NULLS FIRST,
                      address ASC NULLS FIRST) AS body,
           count(*) AS n
    FROM due_tr GROUP BY portfolio_id, as_of
),
watch_t AS (
    SELECT portfolio_id, as_of,
           string_agg(tr, '' ORDER BY end_date DESC, mandate_id ASC NULLS FIRST,
                      lease_type ASC NULLS FIRST, tenant ASC NULLS FIRST,
                      address ASC NULLS FIRST) AS body,
           count(*) AS n
    FROM watch_tr GROUP BY portfolio_id, as_of
),
kept AS (
    SELECT p.portfolio_id, p.source_path, p.source_date, days.as_of
    FROM provenance p CROSS JOIN days
    WHERE p.portfolio_id NOT IN (SELECT portfolio_id FROM rejected)
),
digest AS (
    SELECT k.portfolio_id, k.as_of,
           {{table_head}} || COALESCE(w.body, '') || {{table_tail}} AS watch_html,
           COALESCE(w.n, 0) AS n_watch,
           COALESCE(d.n, 0) AS n_due,
           COALESCE(d.n, 0) > 0 AS has_due,
           {{message_part0}} || {{table_head}} || COALESCE(d.body, '') || {{table_tail}}
           || {{message_part1}} || {{table_head}} || COALESCE(w.body, '') || {{table_tail}}
           || {{message_part2}}
           || replace(replace(replace(k.source_path, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')
           || {{message_part3}} || strftime(k.source_date, '%d/%m/%Y') || {{message_part4}} AS html
    FROM kept k
    LEFT JOIN due_t d ON d.portfolio_id = k.portfolio_id AND d.as_of = k.as_of
    LEFT JOIN watch_t w ON w.portfolio_id = k.portfolio_id AND w.as_of = k.as_of
)
