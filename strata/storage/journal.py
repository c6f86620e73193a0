"""A transaction log stored as a directory of small, write-once JSON records numbered from 0."""

import json
from bisect import bisect_left

from strata.storage.files import Location


class TransactionLog:
    """An append-only log with optimistic concurrency control.

    Writers claim the next entry number. If two race, the second gets a ``WriteConflictError``.
    """

    def __init__(self, folder: Location):
        self._folder = folder

    def _entry(self, number: int) -> Location:
        return self._folder / f"{number:010d}.json"

    def __len__(self) -> int:
        # Numbers are contiguous, so an exponential search avoids listing an ever-growing directory.
        bound = 1
        while self._entry(bound - 1).exists():
            bound *= 2
        numbers = range(bound - 1)
        return bisect_left(
            numbers, True, lo=bound // 2, key=lambda n: not self._entry(n).exists()
        )

    def read(self, number: int) -> dict:
        return json.loads(self._entry(number).read_text())

    def write(self, number: int, record: dict) -> None:
        self._entry(number).create_text(json.dumps(record, indent=1))
