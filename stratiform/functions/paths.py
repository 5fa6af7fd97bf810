"""Path expressions for landed files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def base_name(path: str | Column) -> Column:
    """The last segment of a path (the file name)."""
    c = F.col(path) if isinstance(path, str) else path
    return F.substring_index(c, "/", -1)


def archive_path(path: str | Column, zone: str) -> Column:
    """``zone/<file name>``: where a processed file is moved, subfolders dropped."""
    return F.concat_ws("/", F.lit(zone.rstrip("/")), base_name(path))


def archive_path_of(path: str, zone: str) -> str:
    """The same rule for one path held by the driver."""
    return f"{zone.rstrip('/')}/{path.rstrip('/').rsplit('/', 1)[-1]}"
