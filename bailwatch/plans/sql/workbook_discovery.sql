WITH {{> _files}}
SELECT portfolio_id, kind, path, modification_time, length FROM discovered
