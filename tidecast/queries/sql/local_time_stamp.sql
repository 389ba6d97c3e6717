SELECT DISTINCT
    series_id, polled_at,
    strftime(timezone('Asia/Taipei', polled_at), '%Y%m%d') AS file_day,
    strftime(timezone('Asia/Taipei', polled_at), '%Y/%m/%d %H:%M:%S') AS local_time
FROM api_responses
