"""Reading and writing shared files from inside a task, on any store that PyArrow supports."""

import re
import uuid
from typing import Self
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs


def resolve_filesystem(url: str) -> tuple[fs.FileSystem, str]:
    """The file system and path behind an address as Hadoop spells it."""
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", url), safe=":/@="))


def open_input(url: str, compression: str | None = None) -> pa.NativeFile:
    system, path = resolve_filesystem(url)
    return system.open_input_stream(path, compression=compression)


class AtomicFile:
    """A file that is written under a temporary name and appears whole or not at all.

    Every attempt of a task has its own draft, so a lost or duplicated attempt harms no other.
    """

    def __init__(self, folder: str, compression: str | None = None) -> None:
        self._system, self._folder = resolve_filesystem(folder)
        self._system.create_dir(self._folder)
        self._path = f"{self._folder}/.{uuid.uuid4().hex}.draft"
        self._stream = self._system.open_output_stream(
            self._path, compression=compression
        )
        self._published = False

    def write(self, content: bytes) -> None:
        self._stream.write(content)

    def publish(self, name: str) -> None:
        """Give the file its name, unless another attempt has already delivered it."""
        self._stream.close()
        target = f"{self._folder}/{name}"
        if self._system.get_file_info(target).type == fs.FileType.NotFound:
            self._system.move(self._path, target)
            self._published = True

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exception: object) -> None:
        if not self._published:
            self._stream.close()
            self._system.delete_file(self._path)
