"""Checkpointing for recurring batch jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from larder.functions.times import as_utc
from larder.sources.folders import Folder

_FORMAT = "%Y%m%dT%H%M%S.%fZ"


@dataclass(frozen=True)
class Cursor:
    """The high-water mark of a recurring job. It only moves forward.

    Each position is stored as the name of an empty marker file, so saving one is atomic.
    """

    folder: Folder

    def read(self) -> datetime | None:
        """Return the highest saved position, or None if there is none."""
        return max(self.positions(), default=None)

    def positions(self) -> list[datetime]:
        """Return all saved positions."""
        return [
            as_utc(datetime.strptime(name, _FORMAT))
            for name in self.folder.find("[0-9]*Z")
        ]

    def has_been_at(self, position: datetime) -> bool:
        """Return whether this exact position has been saved."""
        return (self.folder / as_utc(position).strftime(_FORMAT)).exists()

    def advance(self, position: datetime) -> None:
        """Save ``position``. Call this only after all output up to it has been persisted."""
        (self.folder / as_utc(position).strftime(_FORMAT)).touch()
