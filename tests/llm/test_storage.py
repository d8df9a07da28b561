"""Tests for atomic file writes under failed and duplicate task attempts."""

from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from rowkeeper.llm.storage import AtomicTaskFile


def test_task_attempts_are_isolated(tmp_path, monkeypatch):
    monkeypatch.setattr(
        TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 3)
    )

    def open_task_file():
        return AtomicTaskFile(f"file:{tmp_path}", ".bin")

    with pytest.raises(OSError), open_task_file() as failed:
        failed.write(b"half")
        raise OSError("machine lost")
    assert list(tmp_path.iterdir()) == []

    with open_task_file() as first, open_task_file() as duplicate, open_task_file() as reordered:
        for file, content in ((first, b"ab"), (duplicate, b"ab"), (reordered, b"ba")):
            file.write(content)
        assert list(tmp_path.glob("*.bin")) == []
    assert first.name == duplicate.name
    committed = {path.name: path.read_bytes() for path in tmp_path.iterdir()}
    assert committed == {first.name: b"ab", reordered.name: b"ba"}
