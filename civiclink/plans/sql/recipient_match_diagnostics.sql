-- Per kept recipient: rows, match, qualifying rows and the best score over the whole roster.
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
),
per AS (
  SELECT recipient, count(*) FILTER (WHERE score >= need) AS qualifying, max(score) AS best_score
  FROM scored GROUP BY recipient
)
SELECT k.recipient, count(*) AS rows, any_value(m.line_no) AS line_no,
       any_value(p.qualifying) AS qualifying, CAST(any_value(p.best_score) AS INTEGER) AS best_score,
       CASE WHEN any_value(m.line_no) IS NULL THEN 'unmatched' ELSE 'matched' END AS outcome
FROM kept k JOIN per p USING (recipient) LEFT JOIN matched m USING (recipient)
WHERE k.recipient IS NOT NULL
GROUP BY k.recipient
