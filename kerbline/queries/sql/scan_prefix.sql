SELECT file_name, record_no, record_text FROM bucket_records WHERE starts_with(file_name, 'rides')
