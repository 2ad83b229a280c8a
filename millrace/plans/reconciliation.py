"""The daily job that reconciles row counts between the source databases and the serving tables."""

from collections.abc import Callable, Mapping
from time import sleep

from pyspark.sql import DataFrame

from millrace.quality.reconcile import compare_counts
from millrace.quality.scan import Verdict
from millrace.storage.scratch import checkpoint

# Row count tolerance and retry policy.
MAX_COUNT_DELTA = 10
MAX_ATTEMPTS = 5
RETRY_DELAY_SECONDS = 15

Reader = Callable[[], DataFrame]


def reconcile_counts(
    readers: Mapping[str, tuple[Reader, Reader]],
    max_delta: int = MAX_COUNT_DELTA,
    attempts: int = MAX_ATTEMPTS,
    pause_seconds: float = RETRY_DELAY_SECONDS,
) -> Verdict:
    """Compare row counts, passing once every (source, target) pair is within `max_delta` in the same attempt.

    The serving tables lag slightly behind their sources, so a mismatch is retried after a delay, rereading
    both sides. Returns the results of the last attempt.
    """
    if attempts < 1:
        raise ValueError("at least one attempt is needed")
    for attempt in range(attempts):
        if attempt:
            sleep(pause_seconds)
        snapshots = {
            name: (read_source(), read_target())
            for name, (read_source, read_target) in readers.items()
        }
        results = checkpoint(compare_counts(snapshots, max_delta))
        if results.filter("NOT ok").isEmpty():
            return Verdict(results, passed=True)
    return Verdict(results, passed=False)
