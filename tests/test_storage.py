import os

import pytest

from lakeworks.sources import storage


def test_move_new_never_replaces(tmp_path):
    src, dst = tmp_path / "staged", tmp_path / "lake" / "day"
    for folder in (src, tmp_path / "again"):
        folder.mkdir()
        (folder / "part.csv").write_text(folder.name)
    storage.move_new(f"file:{src}", str(dst))
    assert not src.exists() and (dst / "part.csv").read_text() == "staged"
    with pytest.raises(FileExistsError):
        storage.move_new(str(tmp_path / "again"), f"file://{dst}")
    assert (dst / "part.csv").read_text() == "staged"


def test_atomic_write_replaces_and_keeps_bytes(tmp_path):
    target = tmp_path / "a" / "b" / "file.csv.gz"
    storage.write_bytes_atomic(str(target), b"first")
    storage.write_bytes_atomic(str(target), b"\x1f\x8b not really gzip")
    assert target.read_bytes() == b"\x1f\x8b not really gzip"
    assert storage.read_bytes(str(target)) == b"\x1f\x8b not really gzip"
    assert [n for n in os.listdir(target.parent) if n.startswith(".tmp")] == []


def test_json_state_round_trip(tmp_path):
    path = str(tmp_path / "state.json")
    assert storage.read_json(path, default={}) == {}
    storage.write_json(path, {"last_day": "2025-08-01", "version": 3})
    assert storage.read_json(path) == {"last_day": "2025-08-01", "version": 3}
    assert storage.exists(path) and storage.is_file(path)
    assert storage.list_names(str(tmp_path)) == ["state.json"]
