"""Makes the library importable in the Python workers of executors that don't have it installed."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from buyerlens.sources.files import HadoopFileSystem
from buyerlens.sources.scratch import create_scratch_folder

_PACKAGE = Path(__file__).parent
_ARCHIVE = f"{_PACKAGE.name}-modules.zip"


def ship_library(spark: SparkSession) -> None:
    """Distribute the library's modules to all current and future executors, once per application."""
    sc = spark.sparkContext
    # If the library was imported from an archive, it was already distributed with --py-files.
    if not _PACKAGE.is_dir() or any(name.endswith(_ARCHIVE) for name in sc.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    archive_path = f"{create_scratch_folder(spark, 'code')}/{_ARCHIVE}"
    HadoopFileSystem(spark).write_bytes(archive_path, buffer.getvalue())
    sc.addPyFile(archive_path)
