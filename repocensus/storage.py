"""File system helpers built on the Hadoop FileSystem API, so paths resolve as they do in Spark."""

import uuid

from pyspark.sql import SparkSession


def get_hadoop_conf(spark: SparkSession):
    """Return the Hadoop configuration used by this session's readers and writers."""
    return spark._jsparkSession.sessionState().newHadoopConf()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(get_hadoop_conf(spark)), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, so it resolves identically on every node."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def require_paths_absent(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileExistsError`` if any of ``paths`` exists."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"{path} already exists")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder``, failing if it exists."""
    require_paths_absent(spark, folder)
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"Could not create {folder}")


class TemporaryFolder:
    """A uniquely named directory under ``parent`` that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/repocensus-{uuid.uuid4().hex}"
        make_folder(spark, self.path)
        self._file_system, self._made = _get_fs_and_path(spark, self.path)
        self._file_system.deleteOnExit(self._made)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._file_system.delete(self._made, True)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.create(hadoop_path, False).close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within the same file system."""
    file_system, hadoop_path = _get_fs_and_path(spark, source)
    if not file_system.rename(hadoop_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")
