"""A lease-based single-writer lock for any file system with list-after-write consistency.

Each writer creates a uniquely named lease and then lists the other leases. If two writers overlap,
at least one sees the other, so no atomic rename is needed. A lease expires unless a heartbeat
renews it, so a killed job blocks other writers for at most the lease duration.

A writer that acquires the lock also records itself as the latest holder. A job paused past its
lease expiry uses this record to detect a takeover, even by a writer that has since exited, and fail.
"""

import logging
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JError

from wattline.errors import WorkspaceBusyError
from wattline.sources.folders import UniqueFolder, Location

log = logging.getLogger(__name__)

_HEARTBEAT = "heartbeat"
_LATEST_HOLDER = "latest-holder"
_RENEWALS_PER_LEASE = 5


class WriterLock:
    """An exclusive write lock for `owner`, reentrant only for the thread that holds it."""

    def __init__(self, folder: Location, owner: str, lease_seconds: float):
        self.folder = folder
        self.owner = owner
        self.lease_seconds = lease_seconds
        self._tickets: dict[int, _Lease] = {}

    @contextmanager
    def held(self) -> Iterator[None]:
        """Hold the lock for a `with` block. Raises `WorkspaceBusyError` instead of waiting for it.

        The error is also raised on exit if another writer took over during the block, so that the
        work is retried rather than marked complete.
        """
        thread_id = threading.get_ident()
        if thread_id in self._tickets:
            self.confirm()
            yield
            self.confirm()
            return
        self._tickets[thread_id] = lease = _Lease(self)
        try:
            lease.confirm()
            with lease.kept_alive():
                yield
                lease.confirm()
        finally:
            del self._tickets[thread_id]
            lease.folder.remove()

    def confirm(self) -> None:
        """Raise `WorkspaceBusyError` if this thread acquired the lock and has since lost it."""
        if lease := self._tickets.get(threading.get_ident()):
            lease.confirm()

    def require_free(self) -> None:
        """Raise `WorkspaceBusyError` if the lock cannot be acquired immediately."""
        with self.held():
            pass


class _Lease:
    def __init__(self, lock: WriterLock):
        self.lock = lock
        self.folder = UniqueFolder(lock.folder, lock.owner)
        self.renewed = time.time()
        self.is_unbroken = False
        self.was_granted = False

    def confirm(self) -> None:
        """Check for concurrent writers, unless the lease has stayed valid since the last check."""
        if self.is_unbroken and not self._has_lapsed():
            return
        self._renew()
        # Heartbeat ages are measured on the file system's clock, which all writers share.
        heartbeats = (self.lock.folder / "*" / _HEARTBEAT).modification_times()
        heartbeats = {path.split("/")[-2]: mtime for path, mtime in heartbeats.items()}
        cutoff = heartbeats.pop(self.folder.name) - self.lock.lease_seconds
        if other_writers := sorted(
            name for name, mtime in heartbeats.items() if mtime > cutoff
        ):
            raise WorkspaceBusyError(
                f"{self.lock.folder.path} is held by {other_writers[0]}"
            )
        holder_file = self.lock.folder / _LATEST_HOLDER
        if not self.was_granted:
            holder_file.write_text(self.folder.name)
        elif (holder := holder_file.read_text()) != self.folder.name:
            raise WorkspaceBusyError(
                f"{self.lock.folder.path} was taken over by {holder}"
            )
        self.is_unbroken = self.was_granted = True

    @contextmanager
    def kept_alive(self) -> Iterator[None]:
        stop_event = threading.Event()

        def send_heartbeats() -> None:
            while not stop_event.wait(self.lock.lease_seconds / _RENEWALS_PER_LEASE):
                try:
                    self._renew()
                except Py4JError as error:
                    log.warning("could not renew %s: %s", self.folder.path, error)

        heartbeat_thread = threading.Thread(target=send_heartbeats, daemon=True)
        heartbeat_thread.start()
        try:
            yield
        finally:
            stop_event.set()
            heartbeat_thread.join()

    def _has_lapsed(self) -> bool:
        return time.time() - self.renewed >= self.lock.lease_seconds

    def _renew(self) -> None:
        started_at = time.time()
        (self.folder / _HEARTBEAT).write_text("alive")
        self.is_unbroken &= not self._has_lapsed()
        self.renewed = started_at
