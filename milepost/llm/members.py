"""Files of gzip members, written and read by range from inside tasks."""

import gzip
import hashlib
from contextlib import AbstractContextManager
from urllib.parse import quote
from uuid import uuid4

from pyarrow import NativeFile
from pyarrow.fs import FileSystem

_COMPRESSION_LEVEL = 3
_MAX_OPEN_FILES = 16


class MemberWriter(AbstractContextManager):
    """A new file in ``folder`` that appears, at ``uri``, only when it is complete.

    It is named for its content, so a retried task can never put other bytes where an index points.
    """

    def __init__(self, folder: str, suffix: str) -> None:
        self.size, self.uri = 0, None
        self._folder = folder
        self._suffix = suffix
        self._digest = hashlib.sha256()
        self._file_system, self._path = _resolve_filesystem(folder)
        self._file_system.create_dir(self._path)
        self._draft = f"{self._path}/.{uuid4().hex}.draft"
        self._stream = self._file_system.open_output_stream(
            self._draft, compression=None, buffer_size=1 << 20
        )

    def append(self, content: bytes) -> tuple[int, int]:
        """Add a member, and return its offset and compressed length."""
        member = gzip.compress(content, _COMPRESSION_LEVEL, mtime=0)
        self._stream.write(member)
        self._digest.update(member)
        self.size += len(member)
        return self.size - len(member), len(member)

    def __exit__(self, error_type: type | None, *_: object) -> None:
        self._stream.close()
        if error_type is None:
            name = self._digest.hexdigest()[:32] + self._suffix
            self._file_system.move(self._draft, f"{self._path}/{name}")
            self.uri = f"{self._folder}/{name}"
        else:
            self._file_system.delete_file(self._draft)


class MemberReader(AbstractContextManager):
    """Reads single members, and keeps the last few files open."""

    def __init__(self) -> None:
        self._open: dict[str, NativeFile] = {}

    def read(self, file: str, offset: int, length: int) -> bytes:
        if file not in self._open:
            if len(self._open) >= _MAX_OPEN_FILES:
                self._open.pop(next(iter(self._open))).close()
            file_system, path = _resolve_filesystem(file)
            self._open[file] = file_system.open_input_file(path)
        return gzip.decompress(self._open[file].read_at(length, offset))

    def __exit__(self, *_: object) -> None:
        for file in self._open.values():
            file.close()


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """``path`` is written as Hadoop writes it: with a scheme, but not escaped."""
    return FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))
