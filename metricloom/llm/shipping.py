"""Distribution of this package's code to the Python workers on the executors."""

import io
from pathlib import Path
from zipfile import ZipFile

from pyspark.sql import SparkSession

from metricloom.runtime import new_workspace_path
from metricloom.sources.folders import get_fs_and_path, qualify_path

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}-tasks.zip"


def distribute_package(spark: SparkSession) -> None:
    """Ship the package to all executors once per application, unless it was already submitted as an archive."""
    sc = spark.sparkContext
    if not _PACKAGE_DIR.is_dir() or any(
        name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
    ):
        return
    with ZipFile(buffer := io.BytesIO(), "w") as archive:
        for source_file in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(_PACKAGE_DIR.parent).as_posix(),
                source_file.read_bytes(),
            )
    archive_path = qualify_path(
        spark, f"{new_workspace_path(spark, 'code')}/{_ARCHIVE_NAME}"
    )
    fs, hadoop_path = get_fs_and_path(spark, archive_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    sc.addPyFile(archive_path)
