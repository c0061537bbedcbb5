"""File system operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession

_COMMIT_FILE = "note.json"


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme, as Spark reports it."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = _resolve_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, destination: str) -> None:
    file_system, hadoop_path = _resolve_path(spark, source)
    if not file_system.rename(hadoop_path, _resolve_path(spark, destination)[1]):
        raise OSError(f"could not move {source} to {destination}")


def create_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file, failing if it already exists."""
    file_system, hadoop_path = _resolve_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    file_system, hadoop_path = _resolve_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def publish(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically commit ``text``, which must be unique, at ``path``. Return False if another writer committed first.

    A temporary folder with the commit file is renamed to ``path``. If ``path`` exists, the folder is moved inside it,
    which is harmless. On file systems without atomic rename, only one job may publish at a time.
    """
    temp_folder = f"{path}-draft-{uuid.uuid4().hex}"
    create_file(spark, f"{temp_folder}/{_COMMIT_FILE}", text)
    move(spark, temp_folder, path)
    return read_commit_file(spark, path) == text


def is_committed(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path}/{_COMMIT_FILE}")


def read_commit_file(spark: SparkSession, path: str) -> str:
    return read_file(spark, f"{path}/{_COMMIT_FILE}")
