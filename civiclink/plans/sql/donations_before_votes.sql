-- Distinct House votes with a real date, each with the member's donations dated 1 to 30 days before.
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
), parsed AS (
  SELECT short_name,
         CASE WHEN strpos(short_name, '(') = 0 THEN lower(trim(short_name))
              WHEN strpos(short_name, ')') > strpos(short_name, '(')
                THEN trim(split_part(lower(trim(short_name)), '(', 1)) END AS term,
         CASE WHEN strpos(short_name, '(') > 0 AND strpos(short_name, ')') > strpos(short_name, '(')
              THEN substr(short_name, strpos(short_name, '(') + 1,
                          strpos(short_name, ')') - strpos(short_name, '(') - 1) END AS qualifier,
         strpos(short_name, '(') > 0 AND NOT (strpos(short_name, ')') > strpos(short_name, '(')) AS bad_format
  FROM (SELECT DISTINCT short_name FROM house_votes)
), keyed AS (
  SELECT line_no, full_name, state,
         split_part(replace(replace(trim(lower(full_name)), ',', ''), '"', ''), ' ', 1) AS term
  FROM house_members
), cands AS (
  SELECT p.short_name, p.bad_format, count(k.line_no) AS candidates, min(k.line_no) AS first
  FROM parsed p LEFT JOIN keyed k
    ON k.term = p.term AND (p.qualifier IS NULL OR k.state = p.qualifier)
  GROUP BY p.short_name, p.bad_format
), voters AS (
  SELECT c.short_name, c.first AS line_no, k.full_name
  FROM cands c JOIN keyed k ON k.line_no = c.first WHERE c.candidates = 1
), votes AS (
  SELECT DISTINCT m.line_no, v.roll_call_id, v.vote FROM house_votes v JOIN voters m USING (short_name)
), days AS (
  SELECT roll_call_id, min(CASE WHEN regexp_full_match(vote_date, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}')
                                THEN CAST(try_strptime(vote_date, '%-d-%b-%Y') AS DATE) END) AS vote_day
  FROM house_motions GROUP BY roll_call_id
), gifts AS (
  SELECT line_no, donor, amt,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(date, '%m/%d/%Y') AS DATE) END AS day
  FROM linked
)
SELECT v.line_no, v.roll_call_id, v.vote, d.vote_day, count(g.line_no) AS donations,
       count(DISTINCT g.donor) AS donors, CAST(coalesce(sum(g.amt), 0) AS BIGINT) AS total_amount
FROM votes v JOIN days d ON d.roll_call_id = v.roll_call_id AND d.vote_day IS NOT NULL
LEFT JOIN gifts g ON g.line_no = v.line_no AND g.day BETWEEN d.vote_day - 30 AND d.vote_day - 1
GROUP BY v.line_no, v.roll_call_id, v.vote, d.vote_day
