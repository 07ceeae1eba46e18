WITH {{> _files}}
SELECT d.portfolio_id, c.path AS source_path,
       CAST(timezone('UTC', d.modification_time) AS DATE) AS source_date
FROM chosen c JOIN discovered d ON d.path = c.path
WHERE c.kind = 'register'
