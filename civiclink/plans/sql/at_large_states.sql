-- States whose first roster row is at large, with their rows.
SELECT state, count(*) AS rows FROM house_members GROUP BY state
HAVING arg_min(district, line_no) = 'At Large'
