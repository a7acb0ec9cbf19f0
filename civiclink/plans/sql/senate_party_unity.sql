-- Share of a senator's yes/no votes that equal their party's majority side.
WITH roster AS (
  SELECT regexp_replace(full_name, '^﻿', '') AS full_name, state, party,
         split_part(regexp_replace(full_name, '^﻿', ''), ',', 1) || ' (' || party || '-' || state || ')' AS label
  FROM senate_members
), resolved AS (
  SELECT r.full_name, r.state, r.party, v.roll_call_id, v.vote,
         CASE WHEN v.vote IN ('Yea', 'Guilty') THEN 1 WHEN v.vote IN ('Nay', 'Not Guilty') THEN -1 END AS side
  FROM senate_votes v JOIN roster r USING (label)
), sides AS (
  SELECT roll_call_id, party, sign(sum(coalesce(side, 0))) AS party_side FROM resolved GROUP BY roll_call_id, party
)
SELECT full_name, party, state,
       count(*) FILTER (WHERE side IS NOT NULL AND party_side <> 0) AS considered,
       count(*) FILTER (WHERE side IS NOT NULL AND party_side <> 0 AND side = party_side) AS with_party,
       CASE WHEN count(*) FILTER (WHERE side IS NOT NULL AND party_side <> 0) > 0 THEN
         CAST(count(*) FILTER (WHERE side IS NOT NULL AND party_side <> 0 AND side = party_side) AS DOUBLE)
         / count(*) FILTER (WHERE side IS NOT NULL AND party_side <> 0) END AS unity
FROM resolved JOIN sides USING (roll_call_id, party)
GROUP BY full_name, party, state
