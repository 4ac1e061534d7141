"""All-or-nothing publishing of job output.

Output is written to a hidden staging directory and committed by rename once complete. An interrupted
run therefore leaves nothing that a reader could mistake for a result, and is safe to retry.
Overwriting deletes nothing: the previous version is archived in a sibling ``_replaced`` directory.
"""

import posixpath
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from datetime import UTC, datetime
from zlib import crc32

from pyspark.sql import SparkSession

from screenforge.errors import OutputExistsError
from screenforge.storage.files import FileSystem, unique_name

REPLACED_FOLDER = "_replaced"

# Present while multiple entries are being renamed into a directory. A marker left by an interrupted
# run means the output is incomplete, and the next run may overwrite it.
UNFINISHED_MARKER = "_unfinished"


def check_overwrite(
    spark: SparkSession, folder: str, names: Sequence[str], overwrite: bool = False
) -> None:
    """Raise if ``folder`` contains any of ``names`` from a completed run, unless ``overwrite`` is set."""
    fs = FileSystem(spark, folder)
    if (
        overwrite
        or not fs.exists(folder)
        or fs.exists(posixpath.join(folder, _marker_name(names)))
    ):
        return
    for path in (posixpath.join(folder, name) for name in names):
        if fs.exists(path):
            raise OutputExistsError(
                f"{path} already exists; set overwrite to replace it"
            )


@contextmanager
def publishing_all(
    spark: SparkSession, folder: str, names: Sequence[str], overwrite: bool = False
) -> Iterator[str]:
    """Yield a staging directory and, on success, move its entries listed in ``names`` into ``folder``."""
    check_overwrite(spark, folder, names, overwrite)
    fs = FileSystem(spark, folder)
    archive_folder = posixpath.join(
        folder, REPLACED_FOLDER, unique_name(f"{datetime.now(UTC):%Y%m%dT%H%M%S}")
    )

    def archive_existing(name: str) -> None:
        if fs.exists(posixpath.join(folder, name)):
            fs.make_folder(archive_folder)
            fs.rename(posixpath.join(folder, name), f"{archive_folder}/{name}")

    with fs.temporary_folder(folder, "_draft") as staging_folder:
        yield staging_folder
        marker_path = posixpath.join(folder, _marker_name(names))
        if overwrite or fs.exists(marker_path):
            for name in [*names, _marker_name(names)]:
                archive_existing(name)
        with fs.mark_until_done(marker_path) if len(names) > 1 else nullcontext():
            for name in names:
                if fs.exists(f"{staging_folder}/{name}"):
                    fs.rename(f"{staging_folder}/{name}", posixpath.join(folder, name))


@contextmanager
def publishing(
    spark: SparkSession, path: str, overwrite: bool = False
) -> Iterator[str]:
    """Yield a staging path and rename it to ``path`` on success. If nothing is written, ``path`` is not created."""
    folder, name = posixpath.split(path.rstrip("/"))
    with publishing_all(spark, folder or ".", [name], overwrite) as staging_folder:
        yield f"{staging_folder}/{name}"


def _marker_name(names: Sequence[str]) -> str:
    """Return a marker name specific to these entries, so it does not allow overwriting other output."""
    return f"{UNFINISHED_MARKER}-{crc32('/'.join(names).encode()):08x}"
