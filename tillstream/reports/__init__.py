"""Read-only reports on orders, sales, traffic, baskets and Kafka topics."""
