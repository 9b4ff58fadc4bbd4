-- uses: file_ledger
WITH versions AS (
    SELECT f.feed, f.file_name, content, status, record_count, count(*) AS copies, max(received_at) AS latest
    FROM feed_files f JOIN file_ledger USING (file_id)
    GROUP BY ALL
)
SELECT feed, file_name, sum(copies)::BIGINT AS uploads, count(*) AS versions,
       count(*) FILTER (status = 'unreadable') AS unreadable_versions, sum(record_count)::BIGINT AS records_staged,
       max(latest) AS last_received_at
FROM versions
GROUP BY ALL
