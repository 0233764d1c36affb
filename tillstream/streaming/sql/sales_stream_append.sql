SELECT * EXCLUDE (broker_ts) FROM decoded_sales
