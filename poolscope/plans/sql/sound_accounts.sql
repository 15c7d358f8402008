-- The accounts that can be decoded.
SELECT address, extraction_timestamp, name, 'account' AS type, program, space
FROM inspected_accounts
WHERE reason IS NULL
