"""List store folders on a shared file system straight into the ``file_listing`` schema.

Snapshots usually arrive as listing manifests (``file_listing`` Parquet). Where the stores are mounted on every
executor instead, ``read_listing`` walks them in rounds. In each round the folders still to be opened are dealt out
evenly; a task opens folders until it has listed its share of entries and hands back those it did not get to. So a
folder that holds most of a store is soon spread over all tasks, and the driver only knows the roots. Only the direct
entries of a single folder can't be divided: one task lists them, a batch at a time.
"""

from __future__ import annotations

import os
import stat
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import reduce
from itertools import batched

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.schemas import FILE_LISTING

#: Entries that a task lists before it hands back its unopened folders.
SHARE = 20_000
#: Rows that a task holds at a time.
BATCH = 10_000

_WALKED = ("path string, store string, size_bytes long, mtime_us long, inode long, device long, nlink long, uid long, gid long, "
           "mode long, is_dir boolean, is_symlink boolean, link_target string, unopened boolean")


def _entry(store: str, path: str) -> tuple:
    try:
        st = os.lstat(path)
        link = stat.S_ISLNK(st.st_mode)
        target = os.readlink(path) if link else None
    except OSError:
        # It vanished meanwhile or can't be read: keep the path, without its stats.
        return (path, store, *[None] * 8, False, False, None, False)
    return (path, store, st.st_size, st.st_mtime_ns // 1000, st.st_ino, st.st_dev, st.st_nlink, st.st_uid, st.st_gid, st.st_mode,
            stat.S_ISDIR(st.st_mode), link, target, False)


def _walk(folders: Iterator[tuple[str, str]], roots: set[str], share: int) -> Iterator[tuple]:
    """Rows of the folders and of what is in them. Beyond ``share`` rows, folders come back as ``unopened``.

    A folder's own row is written when it is opened, so each has one row however often it was handed back.
    """
    listed = 0
    for first in folders:
        waiting = [first]
        while waiting:
            store, folder = waiting.pop()
            if listed >= share:
                yield (folder, store, *[None] * 11, True)
                continue
            yield _entry(store, folder)
            listed += 1
            try:
                with os.scandir(folder) as entries:
                    for entry in entries:
                        if not entry.is_dir(follow_symlinks=False):
                            yield _entry(store, entry.path)
                            listed += 1
                        elif listed + len(waiting) < share:
                            waiting.append((store, entry.path))
                        else:
                            yield (entry.path, store, *[None] * 11, True)
            except FileNotFoundError:
                # A folder may vanish meanwhile. A store that is missing must not pass for an empty one.
                if folder in roots:
                    raise


def read_listing(spark: SparkSession, roots: dict[str, str], share: int = SHARE) -> DataFrame:
    """All entries below each ``store -> root folder``, the roots included, in the ``file_listing`` schema.

    Symlinks are listed with their own inode and target and never followed. An unreadable folder or a missing root ends
    the job. The rounds are checkpointed, so a lost executor repeats only its part of the current one.
    """
    if share < 1:
        raise ValueError("share must be at least 1")
    top = set(roots.values())

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        folders = (pair for batch in batches for pair in zip(batch["store"], batch["path"]))
        for rows in batched(_walk(folders, top, share), BATCH):
            yield pd.DataFrame(rows, columns=columns, dtype=object)

    columns = [field.split()[0] for field in _WALKED.split(", ")]
    begun = datetime.now(timezone.utc)
    most = 4 * spark.sparkContext.defaultParallelism
    rounds, folders = [], spark.createDataFrame(list(roots.items()), "store string, path string")
    while waiting := folders.count():
        walked = folders.repartition(min(waiting, most)).mapInPandas(walk, _WALKED).checkpoint()
        rounds.append(walked.filter("NOT unopened"))
        folders = walked.filter("unopened").select("store", "path")
    if not rounds:
        return spark.createDataFrame([], FILE_LISTING)
    listed = reduce(DataFrame.unionByName, rounds)
    return listed.withColumns({"mtime": F.timestamp_micros("mtime_us"), "scanned_at": F.lit(begun)}).select(*FILE_LISTING.names)
