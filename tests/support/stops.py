"""Fault injection to simulate an application crash at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from fnmatch import fnmatchcase
from unittest.mock import patch

import pytest

from cohortcast.sources.batches import BatchFolder
from cohortcast.sources.commits import TransactionalFolder


@contextmanager
def stopped_before(table: str, batch_name: str = "*") -> Iterator[None]:
    """Inject and expect a failure just before the enclosed job writes to the table whose path ends in ``table``.

    For a multi-writer folder, the failure occurs after the batch is written but before it is committed by ``claim``.
    """
    next_batch = BatchFolder.next_batch
    claim = TransactionalFolder.claim

    def fail_on_match(folder: BatchFolder, name: str) -> None:
        if folder.path.endswith(table) and fnmatchcase(name, batch_name):
            raise InterruptedError("stopped by the test")

    with (
        patch.object(
            BatchFolder,
            "next_batch",
            lambda folder, name: fail_on_match(folder, name)
            or next_batch(folder, name),
        ),
        patch.object(
            TransactionalFolder,
            "claim",
            lambda folder, batch: fail_on_match(folder, batch.name)
            or claim(folder, batch),
        ),
        pytest.raises(Exception, match="stopped by the test"),
    ):
        yield
