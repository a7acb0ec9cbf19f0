-- The non-null state with the most roster rows; ties go to the smaller state.
SELECT state, count(*) AS rows FROM house_members WHERE state IS NOT NULL
GROUP BY state ORDER BY rows DESC, state LIMIT 1
