-- Pages whose set of neighbouring tags is new in their series, with what changed since the page before.
WITH pages AS (
  SELECT 'fetched_pages' AS source, page_id, url, fetched_at, body FROM fetched_pages WHERE status = 200
  UNION ALL SELECT 'roster_archive', page_id, url, fetched_at, body FROM roster_archive WHERE status = 200
), tagged AS (
  SELECT *, list_transform(regexp_extract_all(body, '<(/?[A-Za-z][^\s/>]*)', 1), lambda t: lower(t)) AS tags FROM pages
), layouts AS (
  SELECT source, page_id, url, fetched_at,
         concat(regexp_extract(url, '^(.*/)', 1), regexp_replace(regexp_extract(url, '([^/]*)$', 1), '[0-9]', '', 'g')) AS series,
         list_sort(list_distinct(list_transform(range(1, len(tags)), lambda i: tags[i] || ' ' || tags[i + 1]))) AS pairs
  FROM tagged WHERE len(tags) > 0 AND tags[-1] = '/' || tags[1]
), ordered AS (
  SELECT *, lag(pairs) OVER (PARTITION BY source, series ORDER BY fetched_at, url, page_id) AS old,
         row_number() OVER (PARTITION BY source, series, pairs ORDER BY fetched_at, url, page_id) AS time
  FROM layouts
)
SELECT source, page_id, list_filter(pairs, lambda p: NOT list_contains(old, p)) AS gained,
       list_filter(old, lambda p: NOT list_contains(pairs, p)) AS lost
FROM ordered WHERE time = 1 AND old IS NOT NULL
