"""A write-ahead journal that records a job's in-progress write for crash recovery."""

import json

from tillstar.paths import SharedPath
from tillstar.scratch import Workspace


class Journal:
    """A write-ahead journal with at most one pending entry.

    A job stages all its output in a workspace, writes a journal entry, publishes the output and
    clears the entry. Publishing staged rows is idempotent, so a run that finds a pending entry
    simply publishes again. Assumes a single writer.
    """

    def __init__(self, folder: SharedPath):
        self._folder = folder
        self._note = folder / "unfinished.json"

    def workspace(self) -> Workspace:
        return Workspace(self._folder.spark, self._folder)

    def unfinished(self) -> dict | None:
        if not self._note.exists():
            return None
        try:
            return json.loads(self._note.read_text())
        except json.JSONDecodeError:
            # The journal write was interrupted. It runs before or after publishing, never during.
            return None

    def begin(self, entry: dict) -> None:
        self._note.write_text(json.dumps(entry))

    def finish(self) -> None:
        self._note.write_text(json.dumps(None))
