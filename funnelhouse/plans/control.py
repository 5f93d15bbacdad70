"""Run locking, step retries, and progress checkpoints."""

import logging
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta
from uuid import uuid4

from funnelhouse.plans.warehouse import Warehouse
from funnelhouse.sources.storage import Folder

log = logging.getLogger(__name__)

RETRY_DELAY = timedelta(minutes=10)
LEASE = timedelta(minutes=5)


class RunInProgress(RuntimeError):
    """Raised when another run is active on the same warehouse."""


@contextmanager
def only_active_run(warehouse: Warehouse, lease: timedelta = LEASE) -> Iterator[None]:
    """Acquire a distributed lock on the warehouse, or raise `RunInProgress` if another run is active.

    Each run writes its own lock file before checking for others, so two runs that start simultaneously may
    both abort but never both proceed. A heartbeat thread rewrites the file to renew the lease; the lock
    file of a killed run is ignored once it is older than ``lease``.
    """
    lock_dir = Folder(warehouse.spark, f"{warehouse.runs_path}/active")
    with lock_dir.temporary_file() as lock_file:
        mtimes = lock_dir.modified()
        now = mtimes.pop(lock_file)
        if any(now - mtime < lease.total_seconds() for mtime in mtimes.values()):
            raise RunInProgress(f"another run is active on {warehouse.root}")

        stop_event = threading.Event()

        def renew_lease() -> None:
            while not stop_event.wait(lease.total_seconds() / 5):
                try:
                    lock_dir.write_text(lock_file, "")
                except Exception:
                    log.exception(
                        "could not renew the claim on %s; trying again", warehouse.root
                    )

        heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
        heartbeat_thread.start()
        try:
            yield
        finally:
            stop_event.set()
            heartbeat_thread.join()


class Run:
    """Executes the steps of a named run and checkpoints each completed step.

    With ``resume``, the latest run of that name is resumed and its completed steps are skipped.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        resume: bool,
        retry_delay: timedelta = RETRY_DELAY,
    ):
        self._notes = Folder(warehouse.spark, f"{warehouse.runs_path}/{name}")
        self._retry_delay = retry_delay
        self._id = self._notes.read_text("id") if resume else None
        if not self._id:
            self._id = uuid4().hex
            self._notes.write_text("id", self._id)

    def step(self, name: str, action: Callable[..., object], *args: object) -> None:
        """Run and checkpoint a step that persists its output, unless this run has already completed it."""
        if self._notes.read_text(f"{name}.done") == self._id:
            log.info("%s: finished earlier", name)
            return
        self.attempt(name, action, *args)
        self._notes.write_text(f"{name}.done", self._id)

    def attempt(self, name: str, action: Callable[..., object], *args: object) -> None:
        """Run a step, retrying once after the retry delay if it fails."""
        try:
            action(*args)
        except Exception as error:
            log.warning(
                "%s failed and will be retried after %s: %s",
                name,
                self._retry_delay,
                error,
            )
            time.sleep(self._retry_delay.total_seconds())
            action(*args)
        log.info("%s: done", name)
