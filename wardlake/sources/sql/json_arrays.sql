-- The objects of the readable lab files.
SELECT file_id, json_extract(document, '$[*]') AS objects
FROM (SELECT file_id, if(json_valid(content), content, NULL) AS document FROM feed_files WHERE feed = 'lab_results')
WHERE json_type(document) = 'ARRAY' AND len([1 FOR item IN objects IF json_type(item) <> 'OBJECT']) = 0
