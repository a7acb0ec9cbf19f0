-- Roster rows per state by district kind.
SELECT state, count(*) AS rows,
       count(*) FILTER (WHERE district = 'At Large') AS at_large,
       count(*) FILTER (WHERE district IN ('Delegate', 'Resident Commissioner')) AS non_voting,
       count(*) FILTER (WHERE district IS NOT NULL AND district NOT IN ('At Large', 'Delegate', 'Resident Commissioner')) AS numbered,
       count(*) FILTER (WHERE district IS NULL) AS no_district
FROM house_members GROUP BY state
