-- Every vote row matched by the unique-surname rule, then each (short, full) pair once.
WITH parsed AS (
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
), matched AS (
  SELECT c.short_name, c.first AS line_no, k.full_name
  FROM cands c JOIN keyed k ON k.line_no = c.first WHERE c.candidates = 1
)
SELECT DISTINCT v.short_name, m.full_name FROM house_votes v JOIN matched m USING (short_name)
