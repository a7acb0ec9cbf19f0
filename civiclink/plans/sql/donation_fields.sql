-- Donor, recipient and the amount as written and as a whole 32-bit number.
SELECT donor, recipient, amount AS amount_text,
       CASE WHEN regexp_full_match(amount, '[+-]?[0-9]+') THEN TRY_CAST(amount AS INTEGER) END AS amount
FROM donations
