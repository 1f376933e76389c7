SELECT day_prefix, file_name AS dataset, count(*) AS line_count FROM {{landed_lines}} GROUP BY ALL
UNION ALL
SELECT day_prefix, 'clickstream', count(*) FROM {{click_archive_stream}} GROUP BY ALL
