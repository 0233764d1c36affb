-- The good rows of the CSV export.
SELECT id, item_id, event_date FROM parsed_lines WHERE is_good
