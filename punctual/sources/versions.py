"""Versioned storage for small artifacts, such as models, where readers always see one complete version.

Each version is a numbered directory that is immutable once committed. The current version is the highest one
with a success marker, so publishing only takes creating an empty file. That is atomic on every file system,
including object stores. Older versions are retained for in-flight readers and for rollback.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from punctual.sources import files

_VERSION_PATTERN = re.compile(r"version-(\d{8})-[0-9a-f]+")


def _list_versions(spark: SparkSession, address: str) -> list[str]:
    """List the version names under ``address``, newest first, including uncommitted ones."""
    return sorted(
        filter(_VERSION_PATTERN.fullmatch, files.children(spark, address)), reverse=True
    )


def get_current_version_path(spark: SparkSession, address: str) -> str | None:
    """Return the current version's directory, if any. Pass a version directory as ``address`` to pin that version."""
    version_paths = [
        files.join_path(address, name) for name in _list_versions(spark, address)
    ] or [str(address)]
    return next(
        (path for path in version_paths if files.is_finished(spark, path)), None
    )


@contextmanager
def new_version(spark: SparkSession, address: str) -> Iterator[str]:
    """Yield a new version directory that is published if the block succeeds and deleted if it raises.

    Concurrent writers get separate directories, and one of their complete versions becomes current.
    """
    next_version = (
        max(
            (
                int(_VERSION_PATTERN.fullmatch(name)[1])
                for name in _list_versions(spark, address)
            ),
            default=0,
        )
        + 1
    )
    with files.new_entry(
        spark, address, f"version-{next_version:08d}-{uuid.uuid4().hex[:12]}"
    ) as version_path:
        yield version_path
        files.write_success_marker(spark, version_path)
    files.write_success_marker(spark, address)
