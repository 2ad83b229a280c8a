"""Event types and typed accessors for their string payload values."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from millrace.functions.text import cast_if_matches

ACTIVITY = "user.activity"
CHECKOUT = "order.checkout"
LOG = "system.log"
METRIC = "application.metric"
EVENT_TYPES = (ACTIVITY, CHECKOUT, LOG, METRIC)


def is_type(event_type: str) -> Column:
    return col("event_type") == event_type


def get_value(key: str) -> Column:
    """Return the payload value for `key`, or null if it is null or missing."""
    return col("payload")[key]


def is_error_log() -> Column:
    return is_type(LOG) & (get_value("level") == "ERROR")


def checkout_customer_id() -> Column:
    return cast_if_matches(get_value("customer_id"), r"\d{1,18}", "bigint")


def checkout_amount() -> Column:
    return cast_if_matches(
        get_value("amount"), r"-?\d{1,10}(?:\.\d{1,2})?", "decimal(12,2)"
    )


def metric_reading() -> Column:
    return cast_if_matches(
        get_value("value"), r"-?\d{1,12}(?:\.\d{1,6})?", "decimal(18,6)"
    )
