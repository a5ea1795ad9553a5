"""Files in the shared folder, written and read from inside tasks through Arrow's file systems."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import Any, BinaryIO

from pyarrow import fs


def write_file(folder: str, name: str, write: Callable[[BinaryIO], Any]) -> tuple[str, Any]:
    """Write ``folder/name`` in one step for readers; return its address and what ``write`` returns.

    The bytes go to a name of their own first, so a stopped or repeated task
    never leaves a half-written file under the final name.
    """
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    draft = f"{path}/_{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(draft) as out:
        result = write(out)
    target = f"{path}/{name}"
    if system.get_file_info(target).type == fs.FileType.NotFound:
        system.move(draft, target)
    else:
        system.delete_file(draft)
    return f"{folder}/{name}", result


def open_file(address: str):
    """A file for random access."""
    system, path = fs.FileSystem.from_uri(address)
    return system.open_input_file(path)
