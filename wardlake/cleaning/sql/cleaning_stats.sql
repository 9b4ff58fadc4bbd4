-- uses: feed_verdicts
SELECT feed,
       count(raw_id) AS rows_extracted,
       count(*) FILTER (verdict = 'duplicate') AS duplicates_removed,
       count(*) FILTER (verdict = 'rejected') AS rows_rejected,
       count(*) FILTER (verdict = 'accepted') AS rows_accepted,
       round(10000 * rows_rejected / greatest(rows_extracted, 1)) / 100 AS rejection_rate_pct,
       if(feed = 'admissions', (SELECT count(*) FROM judged_admissions WHERE raw_id = first_raw_id AND bad_code), NULL)
           AS invalid_codes,
       if(feed = 'lab_results', (SELECT count(*) FROM judged_lab_results WHERE is_abnormal), NULL) AS abnormal_results
FROM unnest(['patients', 'admissions', 'lab_results']) AS feeds(feed)
LEFT JOIN feed_verdicts USING (feed)
GROUP BY feed
