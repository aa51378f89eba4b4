WITH RECURSIVE
named AS (
    SELECT
        payload ->> 'product_id' AS id,
        unnest(list_concat(
            [payload ->> 'product_id', payload ->> 'alias'], payload ->> '$.alias_to[*]'
        )) AS other
    FROM topic_messages
    WHERE event_type = 'product'
),
links AS (
    SELECT DISTINCT unnest([id, other]) AS one_end, unnest([other, id]) AS other_end
    FROM named
    WHERE id <> '' AND other <> ''
),
reach (product_id, reached) AS (
    SELECT one_end, one_end FROM links
    UNION
    SELECT product_id, other_end FROM reach JOIN links ON one_end = reached
)
SELECT product_id, min(reached) AS group_id, count(*) AS group_size
FROM reach
GROUP BY product_id
