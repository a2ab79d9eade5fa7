SELECT asked.qr_code, coalesce(item_no, 0) AS item_no, coalesce(status, 'not_found') AS status,
       report.* EXCLUDE (qr_code, item_no, status)
FROM (SELECT DISTINCT qr_code FROM report_requests) asked
LEFT JOIN {{vehicle_report}} report ON report.qr_code = asked.qr_code
