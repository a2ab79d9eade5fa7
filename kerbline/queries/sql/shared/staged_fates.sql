-- The distinct staged rows, and what a merge does with each.
SELECT s.*,
       CASE WHEN t.feed IS NOT NULL THEN 'already_stored'
            WHEN row_number() OVER (PARTITION BY s.feed, s.key_value
                                    ORDER BY s.file_name, s.record_no) = 1 THEN 'added'
            ELSE 'repeated' END AS fate
FROM (SELECT DISTINCT * FROM {{shared/staged_rows}}) s
LEFT JOIN {{shared/stored_rows}} t ON t.feed = s.feed AND t.key_value = s.key_value
