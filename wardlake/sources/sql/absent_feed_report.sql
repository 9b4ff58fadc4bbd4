-- uses: file_ledger
WITH placed AS (
    SELECT l.*, received_at, if(contains(l.file_name, '/'), regexp_replace(l.file_name, '/[^/]*$', ''), '') AS delivery
    FROM file_ledger l JOIN feed_files USING (file_id)
),
expected AS (
    SELECT delivery, unnest(['patients', 'admissions', 'lab_results']) AS feed, min(received_at) AS first_received_at
    FROM placed
    GROUP BY delivery
),
timed AS (
    SELECT *, received_at <= first_received_at + INTERVAL 24 HOUR AS in_time
    FROM expected LEFT JOIN placed USING (delivery, feed)
),
counted AS (
    SELECT delivery, feed, first_received_at,
           count(*) FILTER (in_time) AS uploads,
           count(*) FILTER (NOT in_time) AS late_uploads,
           coalesce(sum(record_count) FILTER (in_time), 0)::BIGINT AS record_count,
           count(*) FILTER (in_time AND status = 'unreadable') AS unreadable
    FROM timed
    GROUP BY ALL
)
SELECT * EXCLUDE (unreadable),
       CASE WHEN uploads = 0 THEN 'absent'
            WHEN unreadable = uploads THEN 'unreadable'
            WHEN record_count = 0 THEN 'empty'
            ELSE 'received' END AS status
FROM counted
