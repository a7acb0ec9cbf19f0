-- Distinct donor and recipient texts among kept rows; null counts as a value.
WITH kept AS (
  SELECT * FROM donations
  WHERE lower(concat_ws(chr(1), transaction_id, cycle, date, donor, donor_type, recipient,
                        recipient_type, purpose, donor_city, donor_state, donor_zip, employer,
                        occupation, amount, memo)) LIKE '%donation%'
     OR lower(concat_ws(chr(1), transaction_id, cycle, date, donor, donor_type, recipient,
                        recipient_type, purpose, donor_city, donor_state, donor_zip, employer,
                        occupation, amount, memo)) LIKE '%contribution%'
)
SELECT count(DISTINCT coalesce(donor, chr(0) || 'null')) AS donors,
       count(DISTINCT coalesce(recipient, chr(0) || 'null')) AS recipients
FROM kept
