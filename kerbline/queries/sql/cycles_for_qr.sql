SELECT * FROM {{deployment_cycles}} WHERE qr_code IN (SELECT qr_code FROM report_requests)
