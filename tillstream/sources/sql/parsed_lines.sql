-- The data lines of the CSV export, with their values if they are good.
WITH split AS (
    SELECT line_no, string_split(replace(line, '"', ''), ',') AS fields,
           regexp_full_match(
               line, '(([+-]?\d+|"([+-]?\d+)?")?,){2}(\d{4}-\d\d-\d\d|"(\d{4}-\d\d-\d\d)?")?') AS in_form
    FROM model_csv_lines
    WHERE line NOT IN ('', 'id,item_id,event_date')
), typed AS (
    SELECT line_no, TRY_CAST(fields[1] AS BIGINT) AS id, TRY_CAST(fields[2] AS BIGINT) AS item_id,
           TRY_CAST(fields[3] AS DATE) AS event_date,
           in_form AND (fields[1] = '' OR id IS NOT NULL) AND (fields[2] = '' OR item_id IS NOT NULL)
                   AND (fields[3] = '' OR event_date IS NOT NULL) AS is_good
    FROM split
)
SELECT line_no, if(is_good, id, NULL) AS id, if(is_good, item_id, NULL) AS item_id,
       if(is_good, event_date, NULL) AS event_date, is_good
FROM typed
