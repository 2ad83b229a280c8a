"""Change data capture (CDC): database change logs and the current state and history derived from them."""
