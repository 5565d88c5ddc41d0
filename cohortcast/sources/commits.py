"""A directory of numbered batches that supports concurrent writers through optimistic concurrency control.

A writer builds the next batch from the latest one in its own subdirectory, then commits by claiming the next batch
number. On conflict, it rebuilds on top of the winning batch. Every batch is therefore based on its predecessor,
no updates are lost, and a failed writer holds no locks that could block the others.
"""

import uuid
from collections.abc import Callable, Iterator

from cohortcast.sources import files
from cohortcast.sources.batches import Batch, BatchFolder

# Callback that takes the base batch (None if the directory is empty) and the new batch, and writes the new batch.
Writer = Callable[[Batch | None, Batch], object]


class TransactionalFolder(BatchFolder):
    """A directory of ``<number>-<name>.<token>`` batches. A batch is committed once its token claims its number."""

    def commit(self, name: str, write_fn: Writer) -> Batch:
        """Commit a batch on top of the latest one, retrying only if another writer commits first."""
        while not (batch := self.attempt(self.newest(), name, write_fn)):
            pass
        return batch

    def attempt(self, base: Batch | None, name: str, write_fn: Writer) -> Batch | None:
        """Try to commit a batch directly after ``base``. Return None if that batch number is already claimed."""
        candidate = self.locate(
            base.number + 1 if base else 1, f"{name}.{uuid.uuid4().hex}"
        )._replace(name=name)
        write_fn(base, candidate)
        return candidate if self.claim(candidate) else None

    def claim(self, batch: Batch) -> bool:
        return files.claim(self.spark, *_get_claim_path_and_token(batch))

    def is_complete(self, batch: Batch) -> bool:
        if batch.path.endswith(f"-{batch.name}"):
            # Legacy batch with no token, written when the directory had a single writer.
            return super().is_complete(batch)
        return files.exists(self.spark, "/".join(_get_claim_path_and_token(batch)))

    def _started(self, directory: str) -> Iterator[Batch]:
        return (
            batch._replace(name=batch.name.partition(".")[0])
            for batch in super()._started(directory)
        )


def _get_claim_path_and_token(batch: Batch) -> tuple[str, str]:
    return (
        f"{batch.path.rpartition('/')[0]}/_claim-{batch.number:08d}",
        batch.path.rpartition(".")[2],
    )
