"""Helpers to list and move files on any Hadoop-compatible file system.

Only data written by this process is deleted. ``new_unique_dir_path`` and ``register_written_files`` track ownership.
"""

import posixpath
import re
import uuid
from contextlib import closing
from functools import lru_cache

from pyspark.sql import SparkSession

_SCHEME_AND_HOST_PATTERN = re.compile(r"([^/:]+:)?(//[^/]*)?")
_UNIQUE_DIR_PATTERN = re.compile(r"[0-9a-f]{32}-")

_owned_dirs: set[str] = set()
_own_files: set[str] = set()


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    file_system, path_class = _get_file_system(
        spark, _SCHEME_AND_HOST_PATTERN.match(path)[0]
    )
    return file_system, path_class(path)


@lru_cache(maxsize=32)
def _get_file_system(spark: SparkSession, address: str):
    path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    return (
        path_class(f"{address}/").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        ),
        path_class,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and authority, so it is unambiguous outside Spark."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def resolve_path(spark: SparkSession, path: str) -> str:
    """Resolve an existing path to its physical location, following Hadoop-only mount tables such as ``viewfs://``."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return file_system.resolvePath(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    return sorted(status.getPath().getName() for status in _list_status(spark, path))


def file_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Recursively list file sizes in bytes, keyed by relative path. A missing directory gives an empty dict."""
    sizes = {}
    for status in _list_status(spark, path):
        name = status.getPath().getName()
        if status.isDirectory():
            sizes |= {
                f"{name}/{subpath}": size
                for subpath, size in file_sizes(spark, f"{path}/{name}").items()
            }
        else:
            sizes[name] = status.getLen()
    return sizes


def holds_rows(file: str) -> bool:
    """Return whether Spark treats this name as a data file rather than a marker or checksum."""
    return not posixpath.basename(file).startswith(("_", "."))


def _list_status(spark: SparkSession, path: str) -> list:
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return (
        list(file_system.listStatus(hadoop_path))
        if file_system.exists(hadoop_path)
        else []
    )


def create_dir(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as text."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a small file, overwriting any existing contents."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. The destination must not exist."""
    (file_system, source), (_, target) = get_fs_and_path(spark, path), get_fs_and_path(
        spark, new_path
    )
    if not (
        file_system.mkdirs(target.getParent()) and file_system.rename(source, target)
    ):
        raise OSError(f"could not rename {path} to {new_path}")


def move_files(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a directory's files into ``new_path``, which need not exist. Retrying completes an interrupted move."""
    if not exists(spark, path):
        return
    if not exists(spark, new_path):
        rename(spark, path, new_path)
        return
    for name in list_child_names(spark, path):
        # Object stores rename by copying, so an interrupted move can leave a file in both locations.
        # The underscore prefix hides the duplicate from readers.
        prefix = f"_{uuid.uuid4().hex}-" if exists(spark, f"{new_path}/{name}") else ""
        rename(spark, f"{path}/{name}", f"{new_path}/{prefix}{name}")


def new_unique_dir_path(parent: str, suffix: str) -> str:
    """Return a unique path under ``parent`` that this process can write to and later pass to ``remove_owned_dir``."""
    path = f"{parent}/{uuid.uuid4().hex}-{suffix}"
    _owned_dirs.add(path)
    return path


def is_new_folder_name(name: str) -> bool:
    """Return whether a name matches the ``new_unique_dir_path`` format, regardless of which process generated it."""
    return bool(_UNIQUE_DIR_PATTERN.match(name))


def register_written_files(spark: SparkSession, path: str) -> dict[str, int]:
    """Register the files this process just wrote to a new directory and return the sizes of the data files.

    Spark gives every data file a unique name, so it can still be identified after a move.
    """
    sizes = file_sizes(spark, path)
    _own_files.update(map(posixpath.basename, sizes))
    return {file: size for file, size in sizes.items() if holds_rows(file)}


def remove_owned_dir(spark: SparkSession, path: str) -> None:
    """Delete a directory only if this process created it and wrote every file in it."""
    if path not in _owned_dirs:
        return
    _owned_dirs.remove(path)
    file_names = set(map(posixpath.basename, file_sizes(spark, path)))
    if file_names <= _own_files:
        file_system, hadoop_path = get_fs_and_path(spark, path)
        file_system.delete(hadoop_path, True)
        _own_files.difference_update(filter(holds_rows, file_names))
