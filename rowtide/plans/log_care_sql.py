"""DuckDB reference queries for the `log_care` jobs."""

from rowtide.plans.shared_sql import (
    MESSAGES,
    ORDER_MESSAGES,
    VALID_ORDER_MESSAGES,
    build_decode_query,
    whole,
)

CHANGE_LOG_METRICS = f"""
    SELECT topic, log_partition, count(*) AS n_records,
           count(*) FILTER (msg_value IS NULL) AS n_tombstones,
           count(*) FILTER (reason IS NULL AND op = 'c') AS n_inserts,
           count(*) FILTER (reason IS NULL AND op = 'r') AS n_reads,
           count(*) FILTER (reason IS NULL AND op = 'u') AS n_updates,
           count(*) FILTER (reason IS NULL AND op = 'd') AS n_deletes,
           count(*) FILTER (reason <> 'tombstone') AS n_rejected,
           min(log_offset) AS first_offset, max(log_offset) AS last_offset,
           {whole("sum(octet_length(msg_value))")} AS value_bytes
    FROM {MESSAGES} GROUP BY topic, log_partition
"""

FIND_OFFSET_GAPS = """
    SELECT topic, log_partition, log_offset + 1 AS gap_start,
           lead(log_offset) OVER offsets - 1 AS gap_end, gap_end - log_offset AS n_missing,
           log_time AS time_before, lead(log_time) OVER offsets AS time_after
    FROM change_log
    WINDOW offsets AS (PARTITION BY topic, log_partition ORDER BY log_offset)
    QUALIFY n_missing > 0
"""

CONSUMER_LAG = """
    WITH positions AS (
        SELECT * FROM consumer_commits
        QUALIFY row_number() OVER (PARTITION BY group_name, topic, log_partition
                                   ORDER BY committed_at DESC, next_offset DESC) = 1
    )
    SELECT group_name, topic, log_partition, next_offset, max(log_offset) + 1 AS end_offset,
           count(*) FILTER (log_offset >= next_offset) AS n_waiting,
           min(log_time) FILTER (log_offset >= next_offset) AS oldest_waiting
    FROM positions LEFT JOIN change_log USING (topic, log_partition)
    GROUP BY group_name, topic, log_partition, next_offset
"""

FIND_LATE_EVENTS = f"""
    SELECT log_partition, log_offset, id, op, lsn,
           max(lsn) OVER (PARTITION BY id, log_partition ORDER BY log_offset) AS newest_lsn,
           row_number() OVER (PARTITION BY id, log_partition, lsn ORDER BY log_offset) > 1
               AS redelivered
    FROM {VALID_ORDER_MESSAGES} QUALIFY lsn < newest_lsn
"""

SCHEMA_DRIFT_REPORT = f"""
    SELECT member.key AS field_name,
           CASE member.type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number'
                WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number'
                ELSE lower(member.type) END AS json_type,
           member.key IN ('id', 'order_date', 'customer_name', 'product_name', 'price', 'quantity',
                          'status') AS known,
           count(*) AS n_records, min(log_time) AS first_seen, max(log_time) AS last_seen
    FROM (
        SELECT log_time, doc FROM {ORDER_MESSAGES}
        WHERE reason IS DISTINCT FROM 'bad_utf8' AND json_type(doc, '$.payload.after') = 'OBJECT'
    ), LATERAL json_each(doc, '$.payload.after') AS member
    GROUP BY ALL
"""

ROUTE_INCLUDED_TABLES = f"""
    SELECT topic, log_partition, log_offset,
           (doc ->> '$.payload.source.schema') || '.' || (doc ->> '$.payload.source.table')
               AS table_name,
           op
    FROM {MESSAGES}
    WHERE reason IS DISTINCT FROM 'bad_utf8' AND table_name IN ('public.orders', 'public.customers')
"""

SPLIT_DEAD_LETTERS = f"""
    SELECT log_partition, log_offset, reason, msg_value
    FROM {ORDER_MESSAGES} WHERE reason <> 'tombstone'
"""

REPLAY_DEAD_LETTERS = f"""
    WITH repaired AS (
        SELECT log_partition, log_offset,
               if(json_type(doc) = 'OBJECT', 'wrap', 'unquote') AS repair,
               encode(if(repair = 'wrap', '{{"payload":' || doc || '}}', doc ->> '$')) AS msg_value
        FROM {ORDER_MESSAGES}
        WHERE reason <> 'bad_utf8' AND (
            json_type(doc) = 'VARCHAR'
            OR (json_type(doc) = 'OBJECT' AND NOT json_exists(doc, '$.payload')))
    )
    SELECT log_partition, log_offset, repair, id, op, lsn
    FROM ({build_decode_query("repaired")}) WHERE reason IS NULL
"""

DEDUPE_CHANGE_EVENTS = f"""
    SELECT id, lsn, log_partition, log_offset, log_time, op,
           count(*) OVER (PARTITION BY id, lsn) AS deliveries
    FROM {VALID_ORDER_MESSAGES}
    QUALIFY row_number() OVER (PARTITION BY id, lsn ORDER BY log_partition, log_offset) = 1
"""

COMPACT_CHANGE_LOG = """
    SELECT topic, log_partition, log_offset, log_time, msg_key, msg_value
    FROM change_log WHERE msg_key IS NOT NULL
    QUALIFY log_offset = max(log_offset) OVER (PARTITION BY topic, log_partition, msg_key)
        AND msg_value IS NOT NULL
"""
