-- Votes joined to roster rows by exact label.
WITH roster AS (
  SELECT regexp_replace(full_name, '^﻿', '') AS full_name, state, party,
         split_part(regexp_replace(full_name, '^﻿', ''), ',', 1) || ' (' || party || '-' || state || ')' AS label
  FROM senate_members
), resolved AS (
  SELECT r.full_name, r.state, r.party, v.roll_call_id, v.vote,
         CASE WHEN v.vote IN ('Yea', 'Guilty') THEN 1 WHEN v.vote IN ('Nay', 'Not Guilty') THEN -1 END AS side
  FROM senate_votes v JOIN roster r USING (label)
)
SELECT full_name, state, party, roll_call_id, vote FROM resolved
