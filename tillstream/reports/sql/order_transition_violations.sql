SELECT order_id, order_number, product_id, event_ts, previous_status, status, ambiguous
FROM item_events
WHERE NOT CASE WHEN previous_status IS NULL THEN status = 'created'
               WHEN previous_status = 'created' THEN status IN ('paid', 'cancelled')
               WHEN previous_status = 'paid' THEN status IN ('shipped', 'refunded')
               WHEN previous_status = 'shipped' THEN status IN ('delivered', 'lost')
               ELSE false END
