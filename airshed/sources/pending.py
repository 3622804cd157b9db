"""Stage rows until a multi-step write completes, so that a later job can recover it after a failure."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from airshed.scratch import unique_name
from airshed.sources.files import StoragePath


@dataclass(frozen=True)
class PendingCopies:
    """The pending copies staged in `folder` for a single table."""

    folder: StoragePath

    @contextmanager
    def holding(self, write_fn: Callable[[StoragePath], None]) -> Iterator[StoragePath]:
        """Stage a new copy with `write_fn` and yield its path. Delete it only if the block succeeds."""
        staging_path = self.folder / unique_name("write")
        write_fn(staging_path)
        (staging_path / "_READY").touch()
        yield staging_path
        # Delete the marker first, so that a partially deleted copy never looks complete.
        (staging_path / "_READY").remove()
        staging_path.remove()

    def unfinished(self) -> list[StoragePath]:
        """List the fully staged copies that an interrupted job left unapplied."""
        staging_paths = (self.folder / child for child in self.folder.children())
        return [
            path
            for path in staging_paths
            if (path / "_READY").exists() and not (path / "_APPLIED").exists()
        ]

    def finish(self, apply_fn: Callable[[StoragePath], object]) -> None:
        """Call `apply_fn` on each unapplied copy. Another run owns the copy, so mark it applied without deleting it."""
        for staging_path in self.unfinished():
            apply_fn(staging_path)
            (staging_path / "_APPLIED").touch()
