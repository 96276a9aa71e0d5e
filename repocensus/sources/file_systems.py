"""File system access on executors, using the Spark session's storage configuration.

Python workers cannot access Hadoop file systems, so they use PyArrow's. To resolve paths the same
way in both, the session's ViewFS mount tables, HDFS settings and S3 endpoints and credentials are
serialized with the task, as Spark does for its own readers.
"""

import re
from collections.abc import Mapping

from pyarrow import fs
from pyspark.sql import SparkSession

from repocensus import storage

_URI = re.compile(r"(?P<scheme>[^:/]+):(?://(?P<host>[^/]*))?(?P<path>.*)", re.DOTALL)

# Maps Hadoop S3A config keys to PyArrow S3FileSystem options.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "assumed.role.arn": "role_arn",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}
_S3_TLS_KEY = "connection.ssl.enabled"
_HDFS_PREFIXES = ("dfs.", "hadoop.security.authentication", "hadoop.rpc.protection")
_FORWARDED_CONF_PATTERN = "|".join(
    [
        *(f"^{re.escape(prefix)}" for prefix in _HDFS_PREFIXES),
        r"^fs\.viewfs\.mounttable\.",
        *(
            rf"^fs\.s3a\.(bucket\..+\.)?{re.escape(name)}$"
            for name in [*_S3_OPTIONS, _S3_TLS_KEY]
        ),
    ]
)


class FileSystems:
    """Resolves fully qualified Hadoop paths to PyArrow file systems, caching connections."""

    def __init__(self, settings: Mapping[str, str]) -> None:
        self._settings = dict(settings)
        self._connected: dict[tuple[str, str], tuple[fs.FileSystem, str]] = {}

    @classmethod
    def of(cls, spark: SparkSession) -> "FileSystems":
        """Create an instance from the session's current Hadoop configuration."""
        return cls(
            storage.get_hadoop_conf(spark).getValByRegex(_FORWARDED_CONF_PATTERN)
        )

    def locate(self, qualified_path: str) -> tuple[fs.FileSystem, str]:
        """Resolve ``qualified_path`` to a file system and a path within it."""
        scheme, host, path = _URI.fullmatch(qualified_path).groups("")
        if scheme == "viewfs":
            return self.locate(self._behind_mount(host or "default", path))
        if (scheme, host) not in self._connected:
            self._connected[scheme, host] = self._connect(scheme, host)
        file_system, base_path = self._connected[scheme, host]
        return file_system, base_path.rstrip("/") + path or "/"

    def s3_options(self, bucket: str) -> dict[str, str]:
        """Return the PyArrow options for ``bucket``. Per-bucket settings override global ones."""
        conf = self._under("fs.s3a.") | self._under(f"fs.s3a.bucket.{bucket}.")
        options = {
            option: conf[name] for name, option in _S3_OPTIONS.items() if conf.get(name)
        }
        return options | {
            "scheme": "http" if conf.get(_S3_TLS_KEY) == "false" else "https"
        }

    def _connect(self, scheme: str, host: str) -> tuple[fs.FileSystem, str]:
        if scheme in ("s3", "s3a", "s3n"):
            return fs.S3FileSystem(**self.s3_options(host)), host
        if scheme == "hdfs":
            hdfs_conf = {
                k: v for k, v in self._settings.items() if k.startswith(_HDFS_PREFIXES)
            }
            name_node = f"hdfs://{host}" if host else "default"
            return fs.HadoopFileSystem(name_node, port=0, extra_conf=hdfs_conf), ""
        return fs.FileSystem.from_uri(f"{scheme}://{host}/")

    def _behind_mount(self, mount_table: str, path: str) -> str:
        for mount_point, target in self._under(
            f"fs.viewfs.mounttable.{mount_table}.link."
        ).items():
            if f"{path}/".startswith(f"{mount_point}/"):
                return target.rstrip("/") + path.removeprefix(mount_point)
        if fallback := self._settings.get(
            f"fs.viewfs.mounttable.{mount_table}.linkFallback"
        ):
            return fallback.rstrip("/") + path
        raise FileNotFoundError(f"The mount table {mount_table} has no link for {path}")

    def _under(self, prefix: str) -> dict[str, str]:
        return {
            k[len(prefix) :]: v
            for k, v in self._settings.items()
            if k.startswith(prefix)
        }
