-- Roster tokens and need, then each distinct recipient's squashed text.
SELECT line_no, full_name AS source,
       string_split(rtrim(regexp_replace(lower(full_name), '[[:punct:]]', '', 'g')), ' ') AS tokens,
       CAST(greatest(2, len(string_split(rtrim(regexp_replace(lower(full_name), '[[:punct:]]', '', 'g')), ' ')) - 1) AS INTEGER) AS need,
       CAST(NULL AS VARCHAR) AS squashed
FROM house_members
UNION ALL
SELECT NULL, recipient, NULL, NULL, regexp_replace(lower(recipient), '[[:punct:][:space:]]', '', 'g')
FROM (SELECT DISTINCT recipient FROM donations)
