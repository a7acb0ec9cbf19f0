-- Rows whose amount is not a whole 32-bit number, with the reason.
SELECT transaction_id, amount,
       CASE WHEN amount IS NULL OR amount = '' THEN 'empty'
            WHEN regexp_full_match(amount, '[+-]?[0-9]+') THEN 'out_of_range'
            ELSE 'not_integer' END AS reason
FROM donations
WHERE NOT coalesce(regexp_full_match(amount, '[+-]?[0-9]+') AND TRY_CAST(amount AS INTEGER) IS NOT NULL, false)
