"""File-system operations on the lake's storage.

Spark reads and writes the tables; this module covers the few operations the
DataFrame API has no verb for: testing whether a path exists, listing
folders, moving a finished folder into place, small state files, and landing
raw bytes.  It goes through ``pyarrow.fs``, which reaches local disks, HDFS
and object stores alike, and works the same on the driver and in executor
tasks.
"""

from __future__ import annotations

import json
import uuid

import pyarrow.fs as pafs


def _split(uri: str) -> tuple[pafs.FileSystem, str]:
    if uri.startswith("file:"):
        path = uri[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
        return pafs.LocalFileSystem(), path
    if "://" not in uri:
        return pafs.LocalFileSystem(), uri
    return pafs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1) if uri.startswith("s3a://") else uri)


def join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts]])


def exists(uri: str) -> bool:
    fs, path = _split(uri)
    return fs.get_file_info(path).type != pafs.FileType.NotFound


def is_file(uri: str) -> bool:
    fs, path = _split(uri)
    return fs.get_file_info(path).type == pafs.FileType.File


def list_names(uri: str) -> list[str]:
    """Names directly below a folder (empty when it does not exist)."""
    fs, path = _split(uri)
    if fs.get_file_info(path).type != pafs.FileType.Directory:
        return []
    infos = fs.get_file_info(pafs.FileSelector(path, recursive=False))
    return sorted(i.base_name for i in infos)


def remove_tree(uri: str) -> None:
    """Delete a folder created earlier in the same run (staging output); callers pass only such folders."""
    fs, path = _split(uri)
    if fs.get_file_info(path).type == pafs.FileType.Directory:
        fs.delete_dir(path)


def move_new(src: str, dst: str) -> None:
    """Move the finished folder ``src`` to ``dst``, which must not exist yet."""
    fs, src_path = _split(src)
    _, dst_path = _split(dst)
    if fs.get_file_info(dst_path).type != pafs.FileType.NotFound:
        raise FileExistsError(dst)
    fs.create_dir(dst_path.rsplit("/", 1)[0], recursive=True)
    fs.move(src_path, dst_path)


def write_bytes_atomic(uri: str, data: bytes) -> None:
    """Write a whole file under a temporary name, then rename it over the target.

    Readers never see half a file; the rename replaces an existing file in one
    step.  Bytes are stored unchanged; no compression is applied whatever the
    file name's extension.
    """
    fs, path = _split(uri)
    parent = path.rsplit("/", 1)[0]
    fs.create_dir(parent, recursive=True)
    tmp = f"{parent}/.tmp-{uuid.uuid4().hex}"
    with fs.open_output_stream(tmp, compression=None) as out:
        out.write(data)
    fs.move(tmp, path)


def read_bytes(uri: str) -> bytes:
    fs, path = _split(uri)
    with fs.open_input_stream(path, compression=None) as src:
        return src.read()


def read_json(uri: str, default=None):
    if not is_file(uri):
        return default
    return json.loads(read_bytes(uri).decode("utf-8"))


def write_json(uri: str, value) -> None:
    write_bytes_atomic(uri, json.dumps(value, sort_keys=True, default=str).encode("utf-8"))
