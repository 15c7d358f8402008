-- Pool states that have a price. Going through text gives the double nearest to the wide integer.
SELECT *, sqrt_price::VARCHAR::DOUBLE / pow(2, 64) AS root, root * root AS price
FROM pool_states
WHERE sqrt_price > 0
