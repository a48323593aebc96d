"""Package distribution and file system access for Python code running on executors."""

import io
import re
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyarrow import fs
from pyspark.sql import SparkSession

import tillhouse
from tillhouse.sources import files
from tillhouse.sources.scratch import new_scratch_path

_contexts_with_package = WeakSet()
_package_lock = Lock()


def distribute_package(spark: SparkSession) -> None:
    """Ship Tillhouse to the executors as a zip so they can import it without installing it."""
    package_dir = Path(tillhouse.__file__).parent
    with _package_lock:
        # A package imported from an archive has already been distributed via --py-files.
        if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        staging_dir = new_scratch_path(spark, "package")
        zip_path = f"{staging_dir}/{staging_dir.rpartition('/')[2]}.zip"
        files.create_file_atomically(spark, zip_path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(files.qualify_path(spark, zip_path))
        _contexts_with_package.add(spark.sparkContext)


def locate(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified path (e.g. file, hdfs, s3a or gs) to an Arrow file system and a path within it."""
    scheme, authority, path = re.fullmatch(
        r"([\w+.-]+):(?://([^/]*))?(/.*)", qualified_path, re.DOTALL
    ).groups()
    filesystem, base_path = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority or ''}/"
    )
    return filesystem, base_path.rstrip("/") + path
