SELECT file_id,
       CASE WHEN regexp_matches(file_name, '^.+\.[^.]*$') THEN regexp_replace(file_name, '^(.+)\.[^.]*$', '\1')
            ELSE file_name END AS stem
FROM feed_files
