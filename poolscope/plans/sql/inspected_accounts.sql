-- Each distinct account with its type, if it has one, and the reason why it is not sound.
WITH
programs (program, owner) AS (
    VALUES ('whirlpool', 'orcaProgram23456789abcdefghijkmnopqrstuvwxy'),
        ('raydium_amm_v3', 'raydiumProgram23456789abcdefghijkmnopqrstuv')
),
kinds (program, name, size) AS (
    VALUES ('whirlpool', 'Whirlpool', 653), ('whirlpool', 'Position', 216),
        ('whirlpool', 'TickArray', 9988), ('whirlpool', 'PositionBundle', 72),
        ('raydium_amm_v3', 'PoolState', 1544), ('raydium_amm_v3', 'PersonalPositionState', 281),
        ('raydium_amm_v3', 'ProtocolPositionState', 225),
        ('raydium_amm_v3', 'TickArrayState', 10240),
        ('raydium_amm_v3', 'TickArrayBitmapExtension', 1832)
)
SELECT DISTINCT
    address, extraction_timestamp, owner, name, programs.program, octet_length(data)::INTEGER
        AS space,
    CASE WHEN programs.program IS NULL THEN 'unknown_program'
        WHEN coalesce(space, 0) < 8 THEN 'no_tag'
        WHEN name IS NULL THEN 'unknown_type'
        WHEN space < size THEN 'truncated' END AS reason
FROM accounts
LEFT JOIN programs USING (owner)
LEFT JOIN kinds
    ON kinds.program = programs.program
    AND left(sha256('account:' || name), 16) = lower(left(hex(data), 16))
