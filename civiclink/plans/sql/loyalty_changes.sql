-- Every way to split a member's votes by day, and the one that explains their loyalty best.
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
), voters AS (
  SELECT c.short_name, c.first AS line_no, k.full_name
  FROM cands c JOIN keyed k ON k.line_no = c.first WHERE c.candidates = 1
), days AS (
  SELECT roll_call_id, min(CASE WHEN regexp_full_match(vote_date, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}')
                                THEN CAST(try_strptime(vote_date, '%-d-%b-%Y') AS DATE) END) AS vote_day
  FROM house_motions GROUP BY roll_call_id
), yes_no AS (
  SELECT m.line_no, v.roll_call_id, p.party, d.vote_day, CASE WHEN v.vote IN ('Yea', 'Aye') THEN 1 ELSE -1 END AS side
  FROM house_votes v JOIN voters m USING (short_name)
  JOIN house_parties p ON p.line_no = m.line_no AND p.party IS NOT NULL
  JOIN days d ON d.roll_call_id = v.roll_call_id AND d.vote_day IS NOT NULL
  WHERE v.vote IN ('Yea', 'Aye', 'Nay', 'No')
), cast_votes AS (
  SELECT line_no, roll_call_id, party, vote_day, min(side) AS side FROM yes_no
  GROUP BY line_no, roll_call_id, party, vote_day HAVING min(side) = max(side)
), majority AS (
  SELECT roll_call_id, party, sign(sum(side)) AS side FROM cast_votes GROUP BY roll_call_id, party HAVING sum(side) <> 0
), loyalty AS (
  SELECT c.line_no, c.vote_day, c.side = m.side AS loyal
  FROM cast_votes c JOIN majority m ON m.roll_call_id = c.roll_call_id AND m.party = c.party
), cuts AS (
  SELECT c.line_no, c.day, count(*) AS n, count(*) FILTER (WHERE loyal) AS k,
         count(*) FILTER (WHERE vote_day < day) AS n0, count(*) FILTER (WHERE vote_day < day AND loyal) AS k0
  FROM (SELECT DISTINCT line_no, vote_day AS day FROM loyalty) c JOIN loyalty USING (line_no)
  GROUP BY c.line_no, c.day HAVING count(*) FILTER (WHERE vote_day < day) > 0
), gains AS (
  SELECT *, (CASE WHEN k0 > 0 THEN k0 * ln(k0 / n0) ELSE 0 END + CASE WHEN n0 - k0 > 0 THEN (n0 - k0) * ln((n0 - k0) / n0) ELSE 0 END)
       + (CASE WHEN (k - k0) > 0 THEN (k - k0) * ln((k - k0) / (n - n0)) ELSE 0 END + CASE WHEN (n - n0) - (k - k0) > 0 THEN ((n - n0) - (k - k0)) * ln(((n - n0) - (k - k0)) / (n - n0)) ELSE 0 END)
       - (CASE WHEN k > 0 THEN k * ln(k / n) ELSE 0 END + CASE WHEN n - k > 0 THEN (n - k) * ln((n - k) / n) ELSE 0 END) AS gain
  FROM cuts
), best AS (SELECT *, max(gain) OVER (PARTITION BY line_no) AS most FROM gains)
SELECT line_no, day AS change_day, n0 AS votes_before, n - n0 AS votes_after, k0 / n0 AS loyalty_before,
       (k - k0) / (n - n0) AS loyalty_after, gain
FROM best WHERE most > 1e-9 AND gain >= most - 1e-9
QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY day) = 1
