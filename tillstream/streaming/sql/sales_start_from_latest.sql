SELECT * EXCLUDE (broker_ts) FROM decoded_sales WHERE broker_ts >= TIMESTAMPTZ '2026-04-15 00:00:00+00'
