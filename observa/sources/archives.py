"""Zip archives expanded into their members, many archives in parallel.

``scan_archives`` lists archives with the ``binaryFile`` source and expands each one inside a
task, yielding one row per member: ``(archive, member, size, content)``. An archive is read whole
by one task (zip files cannot be split), and a member must fit in a binary cell (2 GB).
"""

from __future__ import annotations

import fnmatch
import io
import zipfile
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

MEMBER_SCHEMA = "archive string, member string, size long, content binary"


def _expand(batches, member_glob: str, skip_lock_files: bool):
    import pandas as pd

    for batch in batches:
        out = {"archive": [], "member": [], "size": [], "content": []}
        for path, content in zip(batch["path"], batch["content"]):
            with zipfile.ZipFile(io.BytesIO(content)) as zf:
                for info in zf.infolist():
                    base = info.filename.rsplit("/", 1)[-1]
                    if info.is_dir() or not fnmatch.fnmatch(base, member_glob):
                        continue
                    if skip_lock_files and base.startswith("~"):
                        continue
                    out["archive"].append(path)
                    out["member"].append(info.filename)
                    out["size"].append(info.file_size)
                    out["content"].append(zf.read(info))
        yield pd.DataFrame(out)


def expand_archives(files: DataFrame, member_glob: str = "*", skip_lock_files: bool = True) -> DataFrame:
    """Members of archives held as binary ``(path, content)`` rows."""
    import observa
    from observa.session import ship_package

    ship_package(files.sparkSession, observa)
    return files.select("path", "content").mapInPandas(
        lambda it: _expand(it, member_glob, skip_lock_files), MEMBER_SCHEMA
    )


def scan_archives(spark: SparkSession, paths: str | Sequence[str], member_glob: str = "*",
                  glob: str = "*.zip", skip_lock_files: bool = True) -> DataFrame:
    """Members of every zip archive under ``paths`` (recursively) matching ``member_glob``."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(paths if isinstance(paths, str) else list(paths))
    )
    return expand_archives(files, member_glob, skip_lock_files)
