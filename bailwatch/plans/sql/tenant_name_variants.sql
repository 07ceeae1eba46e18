WITH {{> _model}},
{{> _tenant_key}}
SELECT tenant_key, count(DISTINCT tenant) AS n_spellings, count(*) AS n_leases
FROM keyed GROUP BY 1 HAVING count(DISTINCT tenant) >= 2
