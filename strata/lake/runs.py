"""Pipeline run control: exclusive locking, fail-fast stages, and retries for transient errors."""

import logging
import re
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta

from strata.errors import LakeError, WriteConflictError
from strata.functions.times import utc_now
from strata.storage.files import Location
from strata.storage.journal import TransactionLog

log = logging.getLogger(__name__)

# Spark error message patterns that indicate a lost executor or a network failure.
_TRANSIENT_CAUSES = re.compile(
    r"ExecutorLostFailure|FetchFailedException|TimeoutException|ConnectException|SocketException"
)


class RunInProgressError(LakeError):
    """Raised when another run holds the lock on the lake."""


class StageFailedError(LakeError):
    """A stage failed. ``statuses`` holds each stage's status, ``__cause__`` the original error."""

    def __init__(self, stage: str, statuses: Mapping[str, str], cause: Exception):
        super().__init__(f"stage {stage} failed: {cause}")
        self.stage = stage
        self.statuses = dict(statuses)


@dataclass(frozen=True)
class RetryPolicy:
    """Retry transient failures with exponential backoff, up to ``times`` retries."""

    times: int = 2
    first_pause_seconds: float = 30

    def call(self, action: Callable[[], object]) -> None:
        for attempt in range(self.times + 1):
            try:
                action()
                return
            except Exception as error:
                if attempt == self.times or not is_transient(error):
                    raise
                log.warning("trying again after a transient failure: %s", error)
                time.sleep(self.first_pause_seconds * 2**attempt)


def is_transient(error: Exception) -> bool:
    """Return whether this is an infrastructure error. Unknown errors count as data errors."""
    if isinstance(error, TimeoutError | ConnectionError):
        return True
    return not isinstance(error, LakeError) and bool(
        _TRANSIENT_CAUSES.search(str(error))
    )


def run_stages(
    stages: Mapping[str, Callable[[], object]], retry: RetryPolicy
) -> dict[str, str]:
    """Run the stages in order and return their statuses, or raise ``StageFailedError``."""
    statuses = dict.fromkeys(stages, "not_started")
    for name, action in stages.items():
        try:
            retry.call(action)
        except Exception as error:
            raise StageFailedError(name, {**statuses, name: "failed"}, error) from error
        statuses[name] = "succeeded"
        log.info("stage %s succeeded", name)
    return statuses


@contextmanager
def exclusive_run(folder: Location, lease: timedelta) -> Iterator[None]:
    """Lock the lake whose run log is in ``folder``, or raise ``RunInProgressError``.

    A killed run cannot release its lock, so the lock is held until ``lease`` expires or
    ``release_lock`` is called.
    """
    run_log = TransactionLog(folder)
    version = len(run_log)
    held_until = run_log.read(version - 1).get("held_until") if version else None
    if held_until and utc_now() < datetime.fromisoformat(held_until):
        raise RunInProgressError(
            f"another run holds {folder.parent} until {held_until} UTC"
        )

    def commit(
        entry_version: int, record: dict[str, str], conflict_detail: str
    ) -> None:
        try:
            run_log.write(entry_version, record)
        except WriteConflictError as error:
            raise RunInProgressError(
                f"another run has taken {folder.parent}, {conflict_detail}"
            ) from error

    commit(
        version, {"held_until": (utc_now() + lease).isoformat()}, "just before this one"
    )
    try:
        yield
    finally:
        commit(
            version + 1,
            {"released_at": utc_now().isoformat()},
            "as this one outlasted its lease",
        )


def release_lock(folder: Location) -> None:
    """Force-release the lock of a run known to be dead, without waiting for lease expiry."""
    run_log = TransactionLog(folder)
    run_log.write(len(run_log), {"released_at": utc_now().isoformat()})
