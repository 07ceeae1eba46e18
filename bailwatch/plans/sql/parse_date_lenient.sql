WITH {{> _model}}
SELECT portfolio_id, row_no, c19,
       COALESCE(parsed,
                CASE WHEN regexp_full_match(c19, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN try_strptime(c19, '%Y-%m-%d')::DATE END) AS end_date
FROM reg_filled WHERE c19 IS NOT NULL
