SELECT * EXCLUDE (copies), event_ts::DATE AS sale_date, copies FROM single_sales
