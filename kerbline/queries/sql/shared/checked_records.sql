-- The feeds' records, each field read as text, as a time and as a number, and why a record is bad.
WITH feeds(feed, width, first_time) AS (
    VALUES ('rides', 9, 3), ('deployments', 4, 3), ('pickups', 5, 4)
), split AS (
    SELECT *,
           [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE nullif(f, '') END
            FOR f IN regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS texts
    FROM bucket_records JOIN feeds ON starts_with(file_name, feed)
), typed AS (
    SELECT *,
           [CASE WHEN regexp_full_match(t, ' *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
                                           || '(\.\d{1,6})?(Z| UTC|[+-]\d\d(:\d\d)?)? *')
                 THEN try_cast(regexp_replace(trim(t), '^(.{19}[.\d]*)(Z| UTC)?$', '\1+00')
                               AS TIMESTAMPTZ) END
            FOR t IN texts] AS times,
           [CASE WHEN regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 THEN try_cast(t AS DOUBLE) END
            FOR t IN texts] AS numbers
    FROM split
)
SELECT file_name, record_no, record_text, feed, texts, times, numbers,
       CASE WHEN record_no = 1 THEN NULL
            WHEN NOT regexp_full_match(record_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN 'quoting'
            WHEN len(texts) <> width THEN 'field_count'
            WHEN texts[1] IS NULL THEN 'null_key'
            WHEN list_count(texts[first_time:first_time + 1])
                 > list_count(times[first_time:first_time + 1]) THEN 'bad_timestamp'
            WHEN list_count(texts[first_time + 2:])
                 > list_count(numbers[first_time + 2:]) THEN 'bad_number'
       END AS reason
FROM typed
