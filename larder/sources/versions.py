"""A commit protocol for atomic, versioned writes.

Spark's overwrite mode deletes the old files before the new ones are in place, so a crash in
between loses data, and concurrent readers fail. Instead, each write goes to its own
``version=<name>`` folders and is committed by creating an empty marker file of that name in
``_finished``. Only one writer per table is supported at a time.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from larder.sources.folders import Folder

logger = logging.getLogger(__name__)

VERSION = "version"
COMMIT_MARKER = "_finished"

# Number of appends a table or partition may accumulate before compaction.
MAX_PENDING_CHANGES = 8
# How long a superseded version is retained so that in-flight readers can finish.
GRACE_SECONDS = 6 * 3600
# Compaction skips a version that exceeds the combined size of all later ones by this factor.
_COMPACTION_SIZE_RATIO = 4


@dataclass(frozen=True)
class Version:
    """A single write. Replaces versions from ``since`` onward, or appends if ``since`` is None."""

    number: int
    since: int | None
    # Isolates this write from files left behind by an earlier failed attempt.
    attempt: str
    # The micro-batch ID, for streaming writes.
    batch_id: int | None = None

    @property
    def name(self) -> str:
        """The version name, e.g. ``0000000007-adds-9f3c01ab-6``. Names sort in write order."""
        operation = "adds" if self.since is None else f"replaces{self.since or ''}"
        name = f"{self.number:010d}-{operation}-{self.attempt}"
        return name if self.batch_id is None else f"{name}-{self.batch_id}"

    @classmethod
    def named(cls, name: str) -> Version:
        """Parse a version from its name or folder path."""
        number, operation, attempt, *batch_id = name.rpartition(f"{VERSION}=")[2].split(
            "-"
        )
        since = (
            None
            if operation == "adds"
            else int(operation.removeprefix("replaces") or 0)
        )
        return cls(int(number), since, attempt, *map(int, batch_id))

    def within(self, parent: Folder) -> Folder:
        """Return this version's folder under a table or partition."""
        return parent / f"{VERSION}={self.name}"


def fold_from(current: Sequence[Folder]) -> int | None:
    """Return the first version number to compact, or None if compaction is not needed.

    Small versions are compacted together until their size justifies rewriting a large one.
    """
    if len(current) <= MAX_PENDING_CHANGES:
        return None
    sizes = [folder.size_bytes() for folder in current]
    start_idx = len(current) // 2
    while start_idx and sizes[start_idx - 1] <= _COMPACTION_SIZE_RATIO * sum(
        sizes[start_idx:]
    ):
        start_idx -= 1
    return Version.named(current[start_idx].path).number


def folders_since_version(folders: Sequence[Folder], number: int) -> list[Folder]:
    """Return the folders whose version number is at least ``number``."""
    return [folder for folder in folders if Version.named(folder.path).number >= number]


class VersionLog:
    """The commit log for a table or other artifact stored in ``folder``.

    To limit disk usage, a long-running job deletes the superseded versions it wrote itself.
    Versions from earlier runs are retained and listed by ``superseded``.
    """

    def __init__(self, folder: Folder) -> None:
        self.folder = folder
        self._own: set[Version] = set()
        self._own_outdated_since: dict[Folder, float] = {}
        self._tidied_at = time.monotonic()

    def finished(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        return [
            Version.named(name) for name in (self.folder / COMMIT_MARKER).find("[0-9]*")
        ]

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the latest commit has this batch ID, which indicates a replay."""
        committed = self.finished()
        return bool(committed) and committed[-1].batch_id == batch_id

    @contextmanager
    def new(
        self, *, since: int | None = 0, batch_id: int | None = None
    ) -> Iterator[Version]:
        """Yield a new version and commit it if the ``with`` block exits without an error."""
        number = max((version.number for version in self.finished()), default=0) + 1
        version = Version(number, since, uuid.uuid4().hex[:8], batch_id)
        yield version
        self._mark_of(version).touch()
        logger.info("wrote version %s of %s", version.name, self.folder.path)
        self._own.add(version)
        if time.monotonic() - self._tidied_at >= GRACE_SECONDS:
            self._remove_own_outdated()

    def current(self, partitions: str | None = None) -> list[Folder]:
        """Return the folders of committed versions that have not been superseded, oldest first.

        For partitioned tables, versions are resolved per folder matching the ``partitions`` glob.
        """
        return [
            folder
            for folders in self.current_by_partition(partitions)
            for folder in folders
        ]

    def current_by_partition(self, partitions: str | None) -> list[list[Folder]]:
        """Return the current version folders, grouped by partition."""
        committed = set(self.finished())
        active: dict[Folder, list[Version]] = {}
        for parent, version in self._written(partitions) if committed else ():
            if version in committed:
                since = version.number if version.since is None else version.since
                active[parent] = [
                    *(v for v in active.get(parent, ()) if v.number < since),
                    version,
                ]
        return [
            [version.within(parent) for version in active[parent]] for parent in active
        ]

    def superseded(self) -> list[str]:
        """Return the paths of superseded and aborted writes, which new readers do not use.

        A version's commit marker is also listed once its data folders have been deleted.
        """
        *older_versions, _ = self.finished() or [None]
        markers = map(self._mark_of, set(older_versions) - self._with_folders())
        return sorted(unused.path for unused in (*self._unused_folders(), *markers))

    def _unused_folders(self) -> set[Folder]:
        latest_number = max((version.number for version in self.finished()), default=0)
        unused = set()
        for partitions in (None, "*=*"):
            written = self._written(partitions)
            candidates = {
                version.within(parent)
                for parent, version in written
                if version.number <= latest_number
            }
            unused |= candidates.difference(self.current(partitions))
        return unused

    def _with_folders(self) -> set[Version]:
        return {
            version
            for partitions in (None, "*=*")
            for _, version in self._written(partitions)
        }

    def _remove_own_outdated(self) -> None:
        """Delete this run's versions that have been superseded for the full grace period."""
        now = self._tidied_at = time.monotonic()
        for folder in self._unused_folders():
            if Version.named(folder.path) in self._own:
                self._own_outdated_since.setdefault(folder, now)
        for folder, superseded_at in list(self._own_outdated_since.items()):
            if now - superseded_at >= GRACE_SECONDS:
                folder.remove()
                del self._own_outdated_since[folder]
        deleted_versions = self._own - self._with_folders() - {self.finished()[-1]}
        for version in deleted_versions:
            self._mark_of(version).remove()
        self._own -= deleted_versions

    def _mark_of(self, version: Version) -> Folder:
        return self.folder / COMMIT_MARKER / version.name

    def _written(self, partitions: str | None) -> Iterator[tuple[Folder, Version]]:
        for path in self.folder.find(
            f"{partitions}/{VERSION}=*" if partitions else f"{VERSION}=*"
        ):
            partition, name = path.split(f"{VERSION}=")
            yield self.folder / partition, Version.named(name)
