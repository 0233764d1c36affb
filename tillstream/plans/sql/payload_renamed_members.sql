SELECT topic, kafka_partition, kafka_offset, field_name, min(member_name) AS member_name,
       arg_min(value, member_name) AS recovered_value
FROM member_readings
WHERE value IS NOT NULL
GROUP BY ALL
HAVING NOT bool_or(member_readings.member_name = field_name)
