"""Files that tasks write to and read from shared storage, at any address that Arrow can open."""

from __future__ import annotations

import io
import uuid
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext

from rowkeeper.sources.filesystem import resolve_arrow_filesystem


def open_file(address: str) -> pa.NativeFile:
    """Open a file for reading at any offset."""
    files, path = resolve_arrow_filesystem(address)
    return files.open_input_file(path)


class AtomicTaskFile:
    """A file that a task writes in a `with` block, safely under retries and speculation.

    It stays hidden until it is complete, and is then named after its content. Another attempt thus
    either writes the same file or leaves this one alone. Readers follow the `name` that the
    committed attempt reports.
    """

    def __init__(self, folder: str, suffix: str):
        self.size = 0
        self.name: str | None = None
        self._files, self._folder = resolve_arrow_filesystem(folder)
        self._suffix = suffix
        self._content = xxhash.xxh3_64()
        self._pending = f"{self._folder}/.{uuid.uuid4().hex}.pending"

    def __enter__(self) -> AtomicTaskFile:
        self._files.create_dir(self._folder)
        self._stream = self._files.open_output_stream(
            self._pending, None, buffer_size=1 << 20
        )
        return self

    def write(self, data: bytes | memoryview) -> None:
        self.size += self._stream.write(data)
        self._content.update(data)

    def __exit__(self, error_type: type | None, *_: object) -> None:
        self._stream.close()
        if error_type:
            self._files.delete_file(self._pending)
            return
        partition = TaskContext.get().partitionId()
        self.name = f"part-{partition:06d}-{self._content.hexdigest()}{self._suffix}"
        self._files.move(self._pending, f"{self._folder}/{self.name}")


def save_arrays(folder: str, arrays: Mapping[str, np.ndarray]) -> str:
    """Store named arrays from within a task, and return their address."""
    packed = io.BytesIO()
    np.savez(packed, **arrays)
    with AtomicTaskFile(folder, ".npz") as file:
        file.write(packed.getbuffer())
    return f"{folder}/{file.name}"


def load_arrays(address: str) -> dict[str, np.ndarray]:
    with open_file(address) as file, np.load(file) as arrays:
        return dict(arrays)
