WITH marked AS (
    SELECT
        *,
        coalesce(record_offset - 1 - lag(record_offset) OVER by_offset, 0) AS missing,
        octet_length(record_value) > 0 AND row_number() OVER by_arrival > 1 AS resent
    FROM records
    WINDOW
        by_offset AS (PARTITION BY record_partition ORDER BY record_offset),
        by_arrival AS (
            PARTITION BY record_value ORDER BY record_timestamp, record_partition, record_offset
        )
)
SELECT
    record_partition,
    count(*) AS records,
    min(record_offset) AS first_offset,
    max(record_offset) AS last_offset,
    sum(missing)::BIGINT AS missing_offsets,
    count(*) FILTER (missing > 0) AS holes,
    max(missing) AS longest_hole,
    count(*) FILTER (resent) AS resent_records
FROM marked
GROUP BY record_partition
