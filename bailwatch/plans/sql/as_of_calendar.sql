SELECT portfolio_id, {{as_of}} AS as_of, CAST(dayofmonth({{as_of}}) AS INTEGER) AS day_of_month,
       dayofmonth({{as_of}}) = 1 AS is_first_of_month
FROM provenance
