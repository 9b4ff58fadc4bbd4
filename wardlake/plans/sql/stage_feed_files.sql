-- uses: file_ledger
SELECT * EXCLUDE (so_far),
       if(record_count > 0, so_far - record_count + 1, NULL) AS first_raw_id,
       if(record_count > 0, so_far, NULL) AS last_raw_id
FROM (SELECT *, (sum(record_count) OVER (PARTITION BY feed ORDER BY file_id))::BIGINT AS so_far FROM file_ledger)
