-- One-row profile of the kept donation rows.
WITH kept AS (
  SELECT * FROM donations
  WHERE lower(concat_ws(chr(1), transaction_id, cycle, date, donor, donor_type, recipient,
                        recipient_type, purpose, donor_city, donor_state, donor_zip, employer,
                        occupation, amount, memo)) LIKE '%donation%'
     OR lower(concat_ws(chr(1), transaction_id, cycle, date, donor, donor_type, recipient,
                        recipient_type, purpose, donor_city, donor_state, donor_zip, employer,
                        occupation, amount, memo)) LIKE '%contribution%'
), typed AS (
  SELECT *, CASE WHEN regexp_full_match(amount, '[+-]?[0-9]+') THEN TRY_CAST(amount AS INTEGER) END AS amt FROM kept),
td AS (SELECT donor, count(*) AS n FROM kept GROUP BY donor ORDER BY n DESC, donor LIMIT 1),
tr AS (SELECT recipient, count(*) AS n FROM kept GROUP BY recipient ORDER BY n DESC, recipient LIMIT 1)
SELECT (SELECT count(DISTINCT coalesce(donor, chr(0) || 'null')) FROM kept) AS donor_count,
       (SELECT count(DISTINCT coalesce(recipient, chr(0) || 'null')) FROM kept) AS recipient_count,
       (SELECT max(amt) FROM typed) AS max_amount,
       (SELECT count(*) FILTER (WHERE amt IS NULL) FROM typed) AS unparsed_amounts,
       (SELECT donor FROM td) AS top_donor, (SELECT n FROM td) AS top_donor_rows,
       (SELECT recipient FROM tr) AS top_recipient, (SELECT n FROM tr) AS top_recipient_rows
