"""Data quality. Checks return rows rather than raise, so one failure never hides another."""
