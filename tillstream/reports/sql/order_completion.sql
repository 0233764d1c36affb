SELECT order_number, count(*) AS item_count, count(*) FILTER (is_final) AS final_items,
       count(*) FILTER (status = 'delivered') AS delivered_items,
       if(bool_or(ambiguous), NULL, item_count = final_items) AS complete,
       if(complete, max(event_ts), NULL) AS completed_at
FROM current_items
GROUP BY order_number
