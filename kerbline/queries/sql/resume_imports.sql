WITH files AS {{validate_files}},
runs AS (
    SELECT feed, unnest([1, 2, 3]) AS run_no FROM (VALUES ('rides'), ('deployments'), ('pickups')) f(feed)
), passed AS (
    SELECT feed, run_no, file_name, data_records
    FROM runs JOIN files USING (feed)
    WHERE verdict = 'accepted' OR (verdict = 'blocked' AND run_no > 1)
), arrivals AS (
    SELECT feed, key_value, min(run_no) AS run_no
    FROM (SELECT feed, key_value, 0 AS run_no FROM {{shared/stored_rows}}
          UNION ALL
          SELECT feed, texts[1], run_no
          FROM passed JOIN {{shared/checked_records}} USING (feed, file_name)
          WHERE record_no > 1)
    GROUP BY feed, key_value
)
SELECT feed, run_no,
       (SELECT count(*) FROM passed p WHERE p.feed = r.feed AND p.run_no = r.run_no) AS files_accepted,
       (SELECT coalesce(sum(data_records), 0)::BIGINT
        FROM passed p WHERE p.feed = r.feed AND p.run_no = r.run_no) AS data_records,
       (SELECT count(*) FROM arrivals a WHERE a.feed = r.feed AND a.run_no = r.run_no) AS rows_added,
       (SELECT count(*) FROM arrivals a WHERE a.feed = r.feed AND a.run_no <= r.run_no) AS table_rows,
       (SELECT min(file_name) FROM files f
        WHERE f.feed = r.feed AND verdict = 'rejected' AND r.run_no = 1) AS stopped_at
FROM runs r
