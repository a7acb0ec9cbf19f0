-- Votes on bills of each topic by the members a donor funds, beside the whole House.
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
), calls AS (
  SELECT DISTINCT topic, unnest(roll_call_ids) AS roll_call_id FROM (
    SELECT roll_call_ids, unnest(CASE WHEN len(found) > 0 THEN found ELSE ['other'] END) AS topic FROM (
      SELECT roll_call_ids, list_filter(['tax', 'immigration', 'gun'], lambda t: contains(lower(coalesce(title, '')), t)) AS found
      FROM house_bills))
), votes AS (
  SELECT m.line_no, c.topic, v.vote IN ('Yea', 'Aye') AS yes
  FROM house_votes v JOIN voters m USING (short_name) JOIN calls c USING (roll_call_id)
  WHERE v.vote IN ('Yea', 'Aye', 'Nay', 'No')
), house AS (
  SELECT topic, avg(CASE WHEN yes THEN 1.0 ELSE 0.0 END) AS house_yes_share FROM votes GROUP BY topic
), funds AS (SELECT DISTINCT donor, line_no FROM linked WHERE donor IS NOT NULL)
SELECT f.donor, v.topic, count(DISTINCT f.line_no) AS members, count(*) FILTER (WHERE v.yes) AS yes,
       count(*) FILTER (WHERE NOT v.yes) AS no, count(*) FILTER (WHERE v.yes) / count(*) AS yes_share,
       any_value(h.house_yes_share) AS house_yes_share
FROM funds f JOIN votes v USING (line_no) JOIN house h USING (topic)
GROUP BY f.donor, v.topic
