"""Shop domain constants: order status transitions and visitor actions."""

from datetime import timedelta

# The order lifecycle: every allowed status transition, with the fraction of items expected to follow it.
EXPECTED_TRANSITION_RATES = {
    ("created", "paid"): 0.7,
    ("created", "cancelled"): 0.3,
    ("paid", "shipped"): 0.9,
    ("paid", "refunded"): 0.1,
    ("shipped", "delivered"): 0.95,
    ("shipped", "lost"): 0.05,
}
OPEN_STATUSES = ("created", "paid", "shipped")
FINAL_STATUSES = ("delivered", "cancelled", "refunded", "lost")

# Visitor actions, in purchase funnel order.
ACTIONS = ("page_view", "add_to_cart", "checkout", "payment")

# Inactivity longer than this ends a session.
SESSION_GAP = timedelta(minutes=30)

# Composite key of an order item. An order event's own ID identifies only the event.
ITEM_KEY = ("order_number", "product_id")
# An item's events are ordered by event time, with the event ID as the tiebreaker.
EVENT_ORDER = ("event_ts", "order_id")
