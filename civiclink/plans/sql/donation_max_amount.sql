-- Largest whole 32-bit amount among kept rows and the number that do not parse.
WITH kept AS (
  SELECT * FROM donations
  WHERE lower(concat_ws(chr(1), transaction_id, cycle, date, donor, donor_type, recipient,
                        recipient_type, purpose, donor_city, donor_state, donor_zip, employer,
                        occupation, amount, memo)) LIKE '%donation%'
     OR lower(concat_ws(chr(1), transaction_id, cycle, date, donor, donor_type, recipient,
                        recipient_type, purpose, donor_city, donor_state, donor_zip, employer,
                        occupation, amount, memo)) LIKE '%contribution%'
), typed AS (
  SELECT CASE WHEN regexp_full_match(amount, '[+-]?[0-9]+') THEN TRY_CAST(amount AS INTEGER) END AS amt FROM kept)
SELECT max(amt) AS max_amount, count(*) FILTER (WHERE amt IS NULL) AS unparsed FROM typed
