-- Every landed page with its array of records, which is null if the page is unreadable.
SELECT page_id, collected_at, page_offset,
       CASE WHEN json_type(doc) = 'OBJECT' AND json_type(doc, 'results') = 'ARRAY'
            THEN (doc -> 'results')::JSON[] END AS results
FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM feed_pages)
