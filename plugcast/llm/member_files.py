"""Multi-member gzip files, written in a single pass and read by byte range.

Each member is compressed independently. Folders are paths or URIs that PyArrow can open on every executor.
"""

import uuid
import zlib
from contextlib import ExitStack
from urllib.parse import urlparse

import xxhash
from pyarrow import fs

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 3


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    if urlparse(folder).scheme in ("", "file"):
        return fs.LocalFileSystem(), folder.removeprefix("file://").removeprefix(
            "file:"
        )
    return fs.FileSystem.from_uri(folder)


class MemberWriter:
    """Writes gzip members to a hidden temporary file and renames it to a content-addressed ``name`` on exit.

    A failed task therefore leaves no visible partial file, and a retried task cannot change a file that
    an index already references.
    """

    def __init__(self, folder: str, suffix: str):
        self.filesystem, self.folder = _resolve_filesystem(folder)
        self.filesystem.create_dir(self.folder)
        self.suffix = suffix
        self.name = None
        self.size = 0
        self.draft = f"{self.folder}/_draft-{uuid.uuid4().hex}"
        self.checksum = xxhash.xxh3_128()
        self.stream = self.filesystem.open_output_stream(
            self.draft, compression=None, buffer_size=2**20
        )

    def add(self, content: bytes) -> tuple[int, int]:
        """Append a member and return its offset and length."""
        member = zlib.compress(content, _COMPRESSION_LEVEL, _GZIP_WBITS)
        self.stream.write(member)
        self.checksum.update(member)
        self.size += len(member)
        return self.size - len(member), len(member)

    def __enter__(self) -> "MemberWriter":
        return self

    def __exit__(self, exc_type: type | None, *_) -> None:
        self.stream.close()
        if exc_type:
            self.filesystem.delete_file(self.draft)
        else:
            self.name = self.checksum.hexdigest() + self.suffix
            self.filesystem.move(self.draft, f"{self.folder}/{self.name}")


class GzipMemberReader(ExitStack):
    """Reads gzip members from the files in a folder, keeping the most recently used file open."""

    def __init__(self, folder: str):
        super().__init__()
        self.filesystem, self.folder = _resolve_filesystem(folder)
        self.name = self.file = None

    def read(self, name: str, offset: int, length: int) -> bytes:
        if name != self.name:
            self.close()
            self.file = self.enter_context(
                self.filesystem.open_input_file(f"{self.folder}/{name}")
            )
            self.name = name
        return zlib.decompress(self.file.read_at(length, offset), _GZIP_WBITS)
