-- Linked rows and amounts from each donor state to each member state.
WITH kept AS (
  SELECT * FROM donations
  WHERE lower(concat_ws(chr(1), transaction_id, cycle, date, donor, donor_type, recipient,
                        recipient_type, purpose, donor_city, donor_state, donor_zip, employer,
                        occupation, amount, memo)) LIKE '%donation%'
     OR lower(concat_ws(chr(1), transaction_id, cycle, date, donor, donor_type, recipient,
                        recipient_type, purpose, donor_city, donor_state, donor_zip, employer,
                        occupation, amount, memo)) LIKE '%contribution%'
), src AS (SELECT * FROM kept), roster AS (
  SELECT line_no, full_name, state,
         string_split(rtrim(regexp_replace(lower(full_name), '[[:punct:]]', '', 'g')), ' ') AS tokens
  FROM house_members
), recips AS (
  SELECT DISTINCT recipient,
         regexp_replace(lower(recipient), '[[:punct:][:space:]]', '', 'g') AS squashed
  FROM src WHERE recipient IS NOT NULL
), scored AS (
  SELECT r.recipient, m.line_no,
         CAST(len(list_filter(m.tokens, lambda t: length(t) >= 3 AND contains(r.squashed, t))) AS INTEGER) AS score,
         greatest(2, len(m.tokens) - 1) AS need
  FROM recips r CROSS JOIN roster m
), matched AS (
  SELECT recipient, min(line_no) AS line_no FROM scored WHERE score >= need GROUP BY recipient
), linked AS (
  SELECT k.*, m.line_no, h.full_name, h.state AS member_state,
         CASE WHEN regexp_full_match(k.amount, '[+-]?[0-9]+') THEN TRY_CAST(k.amount AS INTEGER) END AS amt
  FROM (SELECT * FROM kept QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1) k
  JOIN matched m USING (recipient) JOIN house_members h ON h.line_no = m.line_no
)
SELECT donor_state, member_state, count(*) AS rows, CAST(coalesce(sum(amt), 0) AS BIGINT) AS total_amount
FROM linked GROUP BY donor_state, member_state
