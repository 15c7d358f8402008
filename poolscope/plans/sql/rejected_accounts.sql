-- The accounts that cannot be decoded.
SELECT address, extraction_timestamp, owner, reason, space
FROM inspected_accounts
WHERE reason IS NOT NULL
