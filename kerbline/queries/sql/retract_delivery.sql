WITH fates AS (
    SELECT *, bool_or(timezone('UTC', time_received)::DATE BETWEEN '2025-04-30' AND '2025-05-03')
                  OVER (PARTITION BY feed, file_name) AS withdrawn
    FROM {{shared/staged_fates}}
), resent AS (
    SELECT * FROM fates WHERE NOT withdrawn
    QUALIFY row_number() OVER (PARTITION BY feed, key_value ORDER BY file_name, record_no) = 1
)
SELECT feed, key_value, lost.file_name AS withdrawn_file,
       if(resent.file_name IS NULL, 'removed', 'replaced') AS outcome,
       resent.file_name, resent.record_no, resent.vehicle_id
FROM fates lost LEFT JOIN resent USING (feed, key_value)
WHERE lost.fate = 'added' AND lost.withdrawn
