"""Crash-safe replacement of a partition's files with files holding the same rows, allowing concurrent appends.

Once an exchange is prepared, the partition consists of every file in its live, staging and backup directories, except
the outgoing files being replaced. Each move preserves this invariant, so a crash after any move, or an append between
two moves, never loses or duplicates rows.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection

from tillwatch.sources.files import Location

PENDING, REPLACED = "_exchanges", "_replaced"

_METADATA_FILE = "_terms.json"


class Exchange:
    """A staged file replacement that has not yet finished. ``partition`` is the target partition's directory name."""

    def __init__(self, table: Location, name: str):
        self._table = table
        self._prepared = table / f"{PENDING}/{name}"
        self._set_aside = table / f"{REPLACED}/{name}"
        metadata = json.loads((self._prepared / _METADATA_FILE).read())
        self.partition = metadata["partition"]
        self._outgoing = set(metadata["outgoing"])

    @classmethod
    def prepare(
        cls,
        table: Location,
        partition: str,
        write_files: Callable[[Location], Collection[str]],
    ) -> Exchange:
        """Stage an exchange. ``write_files`` writes the new files and returns the names of the files they replace."""

        def stage_files(temp_dir: Location) -> None:
            metadata = {
                "partition": partition,
                "outgoing": sorted(write_files(temp_dir / partition)),
            }
            (temp_dir / _METADATA_FILE).write(json.dumps(metadata).encode())

        name = uuid.uuid4().hex
        (table / f"{PENDING}/{name}").create_once(stage_files)
        return cls(table, name)

    @classmethod
    def pending(cls, table: Location) -> list[Exchange]:
        """List the table's in-progress or interrupted exchanges."""
        return [cls(table, name) for name in (table / PENDING).names()]

    def files(self) -> list[tuple[Location, list[Location]]]:
        """List the partition's files, grouped by base path (the parent of the partition directory)."""
        base_dirs = self._table, self._prepared, self._set_aside
        return [
            (base_dir, files)
            for base_dir in base_dirs
            if (files := self._staying(base_dir))
        ]

    def finish(self) -> None:
        """Move the outgoing files to the backup directory and all other files into the live directory."""
        live_dir = self._table / self.partition
        staging_dir = self._prepared / self.partition
        if not (self._set_aside / self.partition).exists():
            live_dir.move_to(self._set_aside / self.partition)
        if not live_dir.exists():
            staging_dir.move_to(live_dir)
        for file in (*self._staying(self._prepared), *self._staying(self._set_aside)):
            file.move_to(live_dir / file.name)
        self._prepared.move_to(self._set_aside / "_exchange")

    def _staying(self, base_dir: Location) -> list[Location]:
        partition_dir = base_dir / self.partition
        return [
            partition_dir / name
            for name in partition_dir.names()
            if name not in self._outgoing
        ]
