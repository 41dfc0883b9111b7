"""Direct file access from within Spark tasks."""

import io
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow.fs import FileSystem

# Cache file systems by folder so that a task initializes each one only once.
_FILESYSTEM_CACHE: dict[str, tuple[FileSystem, str]] = {}


class StorageError(Exception):
    """Raised when a file cannot be fetched. This does not imply corruption, so the task fails and Spark retries it."""


def open_file_system(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style folder URI to an Arrow file system and path."""
    fs, path = FileSystem.from_uri(
        quote(folder.replace("s3a://", "s3://", 1), safe="/:@")
    )
    return fs, path.rstrip("/")


@contextmanager
def _wrap_storage_errors(path: str) -> Iterator[None]:
    try:
        yield
    except OSError as error:
        raise StorageError(f"{path}: {error}") from error


class _RangeReader(io.RawIOBase):
    """A raw stream backed by byte-range reads. Seeking performs no I/O."""

    def __init__(self, folder: str, path: str):
        if folder not in _FILESYSTEM_CACHE:
            _FILESYSTEM_CACHE[folder] = open_file_system(folder)
        fs, base_path = _FILESYSTEM_CACHE[folder]
        with _wrap_storage_errors(path):
            self._file = fs.open_input_file(f"{base_path}/{path}")
            self._size = self._file.size()
        self._path, self._position = path, 0

    def readable(self) -> bool:
        return True

    seekable = readable

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("The position lies before the start of the file.")
        self._position = position
        return position

    def _fetch(self, max_bytes: int) -> bytes:
        if (num_bytes := min(max_bytes, self._size - self._position)) <= 0:
            return b""
        with _wrap_storage_errors(self._path):
            data = self._file.read_at(num_bytes, self._position)
        self._position += len(data)
        return data

    def readinto(self, buffer: memoryview) -> int:
        data = self._fetch(len(buffer))
        buffer[: len(data)] = data
        return len(data)

    def readall(self) -> bytes:
        return self._fetch(self._size)

    def close(self) -> None:
        self._file = None
        super().close()


def open_file(folder: str, path: str) -> BinaryIO:
    """Open a seekable stream. I/O failures raise ``StorageError`` so decoders do not mistake them for corruption."""
    return io.BufferedReader(_RangeReader(folder, path), 2**16)
