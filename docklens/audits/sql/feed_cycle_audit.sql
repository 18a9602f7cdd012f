WITH used AS (
    SELECT *, count(*) OVER (PARTITION BY collected_at) AS landed_pages,
           [record ->> 'stationcode' FOR record IN results
               IF json_type(record) = 'OBJECT' AND (record ->> 'stationcode') <> ''] AS codes
    FROM ($page_results)
    QUALIFY page_id = min(page_id) OVER (PARTITION BY collected_at, page_offset)
)
SELECT collected_at, landed_pages, count(*) AS used_pages,
       count(*) FILTER (results IS NULL) AS unreadable_pages,
       coalesce(sum(len(results)), 0)::BIGINT AS records,
       records - coalesce(sum(len(codes)), 0)::BIGINT AS keyless_records,
       list_unique(flatten(list(codes)))::BIGINT AS stations,
       records - keyless_records - stations AS repeated_records,
       unreadable_pages = 0
           AND list(page_offset ORDER BY page_offset) = range(0, 100 * count(*), 100)
           AND arg_max(len(results), page_offset) < 100 AS is_complete
FROM used
GROUP BY collected_at, landed_pages
