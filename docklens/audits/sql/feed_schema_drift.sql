WITH records AS (
    SELECT row_number() OVER () AS record_no, *
    FROM (SELECT collected_at, unnest(results) AS record FROM ($page_results))
    WHERE json_type(record) = 'OBJECT'
), fields AS (
    SELECT record_no, collected_at, member.key AS field, member.type, member.value AS content
    FROM records, json_each(record) AS member
    QUALIFY row_number() OVER (PARTITION BY record_no, member.key ORDER BY member.id DESC) = 1
), paths AS (
    SELECT record_no, field, NULL::VARCHAR AS subfield, type FROM fields
    UNION ALL
    SELECT record_no, field, member.key, member.type
    FROM (FROM fields WHERE type = 'OBJECT'), json_each(content) AS member
    QUALIFY row_number() OVER (PARTITION BY record_no, field, member.key ORDER BY member.id DESC) = 1
), cycles AS (
    SELECT collected_at, count(*) AS size, lag(collected_at) OVER (ORDER BY collected_at) AS previous
    FROM records GROUP BY collected_at
), counted AS (
    SELECT collected_at, previous, known.field, known.subfield,
           CASE WHEN type IS NULL THEN 'absent'
                WHEN type = 'VARCHAR' THEN 'string'
                WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(type) END AS json_type,
           count(*) AS records, count(*) / any_value(size) AS share
    FROM records JOIN cycles USING (collected_at)
    CROSS JOIN (SELECT DISTINCT field, subfield FROM paths) AS known
    LEFT JOIN paths ON paths.record_no = records.record_no AND paths.field = known.field
        AND paths.subfield IS NOT DISTINCT FROM known.subfield
    GROUP BY ALL
)
SELECT collected_at, field, subfield, json_type, records, share,
       CASE WHEN lag(collected_at) OVER in_time = previous THEN lag(share) OVER in_time
            WHEN previous IS NOT NULL THEN 0 END AS previous_share,
       row_number() OVER in_time = 1 AS is_new
FROM counted
WINDOW in_time AS (PARTITION BY field, subfield, json_type ORDER BY collected_at)
