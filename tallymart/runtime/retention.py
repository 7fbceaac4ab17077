"""Retention cleanup for table folders that the current process wrote and later replaced.

This bounds the number of old folders a long-running stream keeps. Folders from earlier runs are
never deleted here; ``BatchTable.superseded`` lists them for the storage's own retention policy.
"""

import time
from datetime import timedelta
from threading import Lock

from tallymart.runtime.folders import Folder

_lock = Lock()
_registered_folders: set[str] = set()
_expiry_times: dict[Folder, float] = {}


def register_folder(folder: Folder) -> None:
    """Record that the current process created the folder."""
    with _lock:
        _registered_folders.add(folder.path)


def schedule_expiry(folder: Folder, grace_period: timedelta) -> None:
    """Schedule a registered folder to expire after ``grace_period``, so readers can finish."""
    with _lock:
        if folder.path in _registered_folders:
            _registered_folders.remove(folder.path)
            _expiry_times[folder] = time.monotonic() + grace_period.total_seconds()


def delete_expired() -> None:
    """Delete the folders whose grace period has elapsed."""
    with _lock:
        for folder in [
            folder
            for folder, expiry in _expiry_times.items()
            if expiry <= time.monotonic()
        ]:
            folder.file_system.delete(folder.hadoop_path, True)
            del _expiry_times[folder]
