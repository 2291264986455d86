"""List, open and split WARC files from Python workers using PyArrow filesystems.

Payloads can contain arbitrary bytes, including other records, so record boundaries cannot be found
by searching. Files are therefore split only at the offsets listed in a sidecar index.
"""

import json
import os
import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from urllib.parse import urlsplit

from pyarrow import fs

_WARC_SUFFIXES = (".warc", ".warc.gz")
_INDEX_SUFFIX = ".index"


@dataclass(frozen=True)
class FileSplit:
    """A range of `n_records` records starting at byte `offset`; None means read to end of file."""

    path: str
    n_bytes: int
    offset: int = 0
    first_record: int = 0
    n_records: int | None = None


def resolve(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path or URI to a filesystem and a path within it."""
    if urlsplit(path).scheme not in ("", "file"):
        return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
    local_path = (
        f"/{path.removeprefix('file:').lstrip('/')}"
        if path.startswith("file:")
        else path
    )
    return fs.LocalFileSystem(), os.path.abspath(local_path)


def list_archives(path: str) -> list[fs.FileInfo]:
    """List the file at `path`, or all .warc and .warc.gz files anywhere under it, sorted by path."""
    filesystem, root = resolve(path)
    root_info = filesystem.get_file_info(root)
    if root_info.is_file:
        return [root_info]
    entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
    archives = (
        file for file in entries if file.is_file and file.path.endswith(_WARC_SUFFIXES)
    )
    return sorted(archives, key=lambda file: file.path)


def write_index(
    filesystem: fs.FileSystem, path: str, split_points: Sequence[tuple[int, int]]
) -> None:
    """Write split points as (byte offset, record offset) pairs, including file start and end."""
    with filesystem.open_output_stream(path + _INDEX_SUFFIX) as index:
        index.write(json.dumps(split_points).encode())


def split_archive(
    filesystem: fs.FileSystem, file: fs.FileInfo, max_bytes: float
) -> list[FileSplit]:
    """Return a file's splits, or one split if it fits `max_bytes` or no index matches its size."""
    single_split = [FileSplit(file.path, file.size)]
    if (
        file.size <= max_bytes
        or not filesystem.get_file_info(file.path + _INDEX_SUFFIX).is_file
    ):
        return single_split
    with filesystem.open_input_stream(file.path + _INDEX_SUFFIX) as index:
        split_points = json.loads(index.read())
    if split_points[-1][0] != file.size:
        return single_split
    return [
        FileSplit(
            file.path,
            end_offset - offset,
            offset,
            first_record,
            end_record - first_record,
        )
        for (offset, first_record), (end_offset, end_record) in pairwise(split_points)
    ]
