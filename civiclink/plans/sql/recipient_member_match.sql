-- Every distinct recipient against every roster row; the lowest qualifying line number wins.
WITH src AS (SELECT * FROM donations), roster AS (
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
)
SELECT m.recipient, m.line_no, h.full_name
FROM matched m JOIN house_members h ON h.line_no = m.line_no
