WITH {{> _files}}
SELECT portfolio_id, kind, path FROM chosen
