WITH {{> _model}},
days AS (
    SELECT d::DATE AS as_of FROM generate_series({{first_day}}::TIMESTAMP, {{last_day}}::TIMESTAMP,
                                                 INTERVAL 1 DAY) AS g(d)
)
SELECT t.portfolio_id, t.mandate_id, t.lease_type, t.tenant, t.address, t.end_date, days.as_of
FROM typed_w t JOIN days
  ON days.as_of >= t.notice AND (t.end_date = days.as_of OR t.end_date - 243 = days.as_of)
