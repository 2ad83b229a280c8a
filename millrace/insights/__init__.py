"""Analytics on event history and orders: users, revenue, operations and predictions."""
