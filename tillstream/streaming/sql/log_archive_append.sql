SELECT log_id, user_id, action, page, event_ts, event_ts::DATE AS event_date FROM decoded_logs
