"""A small JSON state document with atomic updates on any file system."""

import json
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError

from tallymart.runtime.folders import Folder

_PARTIAL_READ_ERRORS = ("ChecksumException", "EOFException")


@dataclass(frozen=True)
class StateFile:
    """State stored in two alternating files, so an interrupted write keeps the previous version.

    Reads need no directory listing, so their cost is independent of the folder's other contents.
    Concurrent writers are not supported.
    """

    folder: Folder

    def read(self) -> dict | None:
        """Return the latest fully written state, or None if there is none."""
        return self._latest()["state"]

    def write(self, state: dict) -> None:
        """Write ``state`` as the next version."""
        version = self._latest()["version"] + 1
        self._file(version).write_text(json.dumps({"version": version, "state": state}))

    def _file(self, version: int) -> Folder:
        return self.folder / f"_state-{version % 2}.json"

    def _latest(self) -> dict:
        files = [file for file in map(self._file, range(2)) if file.exists()]
        valid_docs = [doc for doc in map(_try_read_json, files) if doc]
        if len(files) == 2 and not valid_docs:
            raise OSError(f"both state files of {self.folder.path} are damaged")
        return max(
            valid_docs,
            key=lambda d: d["version"],
            default={"version": 0, "state": None},
        )


def _try_read_json(file: Folder) -> dict | None:
    try:
        return json.loads(file.read_text())
    except json.JSONDecodeError:
        return None
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() in _PARTIAL_READ_ERRORS:
            return None
        raise
