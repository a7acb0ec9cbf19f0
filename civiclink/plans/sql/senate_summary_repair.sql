-- Raw summary lines split on every comma; fields 3 to 6 joined into the question.
WITH f AS (SELECT string_split(line, ',') AS p FROM senate_menu_lines WHERE line <> 'roll_call_id,vote_date, title,question')
SELECT p[1] AS roll_call_id, p[2] AS vote_date, p[3] AS title,
       CASE WHEN len(p) >= 4 THEN array_to_string(p[4:7], '') END AS question
FROM f
