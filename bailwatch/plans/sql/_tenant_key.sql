keyed AS (
    SELECT *,
           lower(trim(regexp_replace(nfc_normalize(tenant),
                 '[\s\x{000B}\x{001C}-\x{001F}\x{0085}\p{Z}]+', ' ', 'g'),
                 ' ')) AS tenant_key
    FROM leases WHERE tenant IS NOT NULL
)
