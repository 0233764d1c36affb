WITH expected(from_status, to_status, expected_share) AS (
    VALUES ('created', 'paid', 0.7), ('created', 'cancelled', 0.3), ('paid', 'shipped', 0.9),
           ('paid', 'refunded', 0.1), ('shipped', 'delivered', 0.95), ('shipped', 'lost', 0.05)
)
SELECT from_status, to_status, moves, moves / sum(moves) OVER (PARTITION BY from_status) AS share,
       coalesce(expected_share, 0)::DOUBLE AS expected_share
FROM (
    SELECT previous_status AS from_status, status AS to_status, count(*) AS moves
    FROM item_events
    WHERE NOT ambiguous AND previous_status IS NOT NULL
    GROUP BY ALL
) LEFT JOIN expected USING (from_status, to_status)
