"""Files that tasks write and read themselves, in any store that Arrow can reach."""

from __future__ import annotations

import uuid

from pyarrow import fs


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder on a shared disk, HDFS or an object store."""
    if uri.startswith("file:"):
        uri = "file:///" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(uri)


def write_whole(uri: str, name: str, content: bytes) -> None:
    """Write one file so that it is there whole or not at all, also when a task runs twice."""
    store, folder = open_store(uri)
    store.create_dir(folder)
    own = f"{folder}/.{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(own, compression=None) as file:
        file.write(content)
    store.move(own, f"{folder}/{name}")


def read_whole(uri: str, name: str) -> bytes:
    store, folder = open_store(uri)
    with store.open_input_stream(f"{folder}/{name}", compression=None) as file:
        return file.read()
