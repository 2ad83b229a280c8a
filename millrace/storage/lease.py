"""File-based leases that prevent concurrent writes to the same table."""

import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JError

from millrace.storage.paths import SharedPath

RENEW_SECONDS = 15

# A killed application cannot release its lease, so leases expire after this long without renewal.
EXPIRY_SECONDS = 4 * RENEW_SECONDS

_LOCAL_LOCKS: dict[str, threading.RLock] = {}


class AlreadyRunningError(RuntimeError):
    """Raised when another job is writing to one of the tables."""


@contextmanager
def leased(directory: SharedPath) -> Iterator[None]:
    """Lease a directory exclusively to this application, using an empty file's modification time as a heartbeat."""
    app_id = directory.spark.sparkContext.applicationId
    stop_event = threading.Event()
    lease_file = directory / "_leases" / f"{app_id}@{uuid.uuid4().hex}"

    def renew_lease() -> None:
        while not stop_event.wait(RENEW_SECONDS):
            with suppress(Py4JError, OSError):
                lease_file.touch()

    # Create the lease before checking for others so that, if two applications race, at least one backs off.
    lease_file.make_temporary(folder=False)
    (heartbeat_thread := threading.Thread(target=renew_lease, daemon=True)).start()
    try:
        for file in (directory / "_leases").glob():
            holder_id = file.name.rpartition("@")[0]
            if (
                holder_id != app_id
                and time.time() - file.modified_at() < EXPIRY_SECONDS
            ):
                raise AlreadyRunningError(
                    f"application {holder_id} is writing {directory}"
                )
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
        lease_file.remove_temporary()


@contextmanager
def sole_writer(directory: SharedPath) -> Iterator[None]:
    """Acquire exclusive write access. Other threads block, and other applications get `AlreadyRunningError`."""
    with _LOCAL_LOCKS.setdefault(str(directory), threading.RLock()), leased(directory):
        yield
