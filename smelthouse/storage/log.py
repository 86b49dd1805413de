"""A small, atomically updated JSON document, stored as versioned files. The highest version is current."""

import json
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from threading import RLock
from typing import Any

from pyspark.sql import SparkSession

from smelthouse.storage.files import HadoopFileSystem

# Serializes updates across the threads of one job. Separate jobs use optimistic concurrency:
# a writer that finds its version already committed retries with the next one.
_UPDATE_LOCK = RLock()


class MetadataLog:
    """A versioned key-value document stored in `folder`. `on_update` is called with the keys that changed."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        on_update: Callable[[list[str]], None] = lambda keys: None,
    ):
        self._folder = folder
        self._files = HadoopFileSystem(spark, folder)
        self._on_update = on_update
        self._newest: tuple[int, dict[str, Any]] = 0, {}
        self._pending: dict[str, Any] | None = None

    def read(self) -> Mapping[str, Any]:
        """Return the current document, including uncommitted changes buffered by `together`."""
        return self._latest()[1] | (self._pending or {})

    def history(self) -> Iterator[Mapping[str, Any]]:
        """Iterate over all committed versions of the document, newest first."""
        return map(self._document, range(self._latest()[0], 0, -1))

    def update(self, changes: Mapping[str, Any]) -> None:
        """Set the given keys to new values, skipping the write if nothing changed."""
        with _UPDATE_LOCK:
            if self._pending is not None:
                self._pending |= changes
                return
            version, document = self._latest()
            changed_keys = [
                key
                for key, value in changes.items()
                if key not in document or document[key] != value
            ]
            while changed_keys and not self._create(
                version + 1, document | dict(changes)
            ):
                previous, (version, document) = document, self._latest()
                if conflicts := [
                    key
                    for key in changed_keys
                    if document.get(key) != previous.get(key)
                ]:
                    raise FileExistsError(
                        f"another writer has just changed {', '.join(conflicts)} in {self._folder}"
                    )
        if changed_keys:
            self._on_update(changed_keys)

    @contextmanager
    def together(self) -> Iterator[None]:
        """Commit this instance's updates within the block as one transaction, or discard them if the block fails."""
        if self._pending is not None:
            yield
            return
        self._pending = changes = {}
        try:
            yield
        finally:
            self._pending = None
        self.update(changes)

    def _latest(self) -> tuple[int, dict[str, Any]]:
        """Return the latest version number and its document.

        Versions are contiguous, so exponential search finds the latest without listing the directory.
        """
        version, document = cached = self._newest
        step = 1
        while self._files.exists(self._path(version + step)):
            version, step = version + step, 2 * step
        while step := step // 2:
            version += step * self._files.exists(self._path(version + step))
        if version != cached[0]:
            self._newest = version, document = version, self._document(version)
        return version, document

    def _create(self, version: int, document: Mapping[str, Any]) -> bool:
        try:
            self._files.create_text(self._path(version), json.dumps(document))
        except FileExistsError:
            return False
        return True

    def _document(self, version: int) -> dict[str, Any]:
        return json.loads(self._files.read_text(self._path(version)))

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"
