"""Files of own formats on the storage that all executors share."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyarrow import fs


@contextmanager
def new_file(folder: str, suffix: str):
    """(path, stream) of a file in ``folder`` with a name no other task or attempt uses.

    A task that is run again writes a new file; only the paths that a finished task returns count.
    """
    system, inner = fs.FileSystem.from_uri(folder)
    system.create_dir(inner, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    with system.open_output_stream(f"{inner}/{name}", compression=None) as stream:
        yield f"{folder}/{name}", stream


def open_file(path: str):
    """A readable, seekable stream."""
    system, inner = fs.FileSystem.from_uri(path)
    return system.open_input_file(inner)


def delete_file(path: str) -> None:
    """Remove a file that this run has made; one that is gone already is no error."""
    system, inner = fs.FileSystem.from_uri(path)
    try:
        system.delete_file(inner)
    except FileNotFoundError:
        pass
