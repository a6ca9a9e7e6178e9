"""Folder access for Python tasks through Arrow filesystems, using the Spark session's storage settings."""

import posixpath
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import SparkSession

from webentities.sources.filesystem import URL_PATTERN, hadoop_location, join

_S3_SCHEMES = ("s3", "s3a", "s3n")
_AZURE_SCHEMES = ("abfs", "abfss")

# Hadoop configuration key prefixes for each URL scheme.
_SETTING_PREFIXES = {
    "hdfs": ("dfs.", "hadoop.security.", "hadoop.rpc."),
    "gs": ("fs.gs.",),
    **dict.fromkeys(_S3_SCHEMES, ("fs.s3a.",)),
    **dict.fromkeys(_AZURE_SCHEMES, ("fs.azure.",)),
}

# Maps Hadoop S3 settings to Arrow option names.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "assumed.role.arn": "role_arn",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}


@dataclass(frozen=True)
class TaskFolder:
    """A folder's fully qualified URL and the Hadoop settings for its storage, serialised with each task.

    For anything not in the settings, such as credentials, Arrow falls back to the host's defaults.
    """

    url: str
    settings: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> "TaskFolder":
        """Resolve a path using the session's configuration, following mount points such as those of ``viewfs``."""
        filesystem, location = hadoop_location(spark, path)
        ancestor = filesystem.makeQualified(location)
        missing_parts = []
        while not (ancestor.isRoot() or filesystem.exists(ancestor)):
            ancestor, missing_parts = ancestor.getParent(), [
                ancestor.getName(),
                *missing_parts,
            ]
        return cls.at_url(
            spark, join(filesystem.resolvePath(ancestor).toString(), *missing_parts)
        )

    @classmethod
    def at_url(cls, spark: SparkSession, url: str) -> "TaskFolder":
        """Create an instance from a fully qualified URL and the session's settings for its scheme."""
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        prefixes = _SETTING_PREFIXES.get(URL_PATTERN.fullmatch(url)["scheme"], ())
        prefix_props = (
            (prefix, dict(hadoop_conf.getPropsWithPrefix(prefix)))
            for prefix in prefixes
        )
        return cls(
            url,
            {
                prefix + name: value
                for prefix, props in prefix_props
                for name, value in props.items()
            },
        )

    def connect(self) -> "OpenFolder":
        """Connect to the filesystem. This may make a network request, so call it once per task."""
        scheme, authority, path = URL_PATTERN.fullmatch(self.url).groups("")
        if scheme == "file":
            return OpenFolder(pyarrow.fs.LocalFileSystem(), path)
        if scheme == "hdfs":
            host, _, port = authority.partition(":")
            options = {
                "host": host or "default",
                "port": int(port or 0),
                "extra_conf": dict(self.settings),
            }
            return OpenFolder(pyarrow.fs.HadoopFileSystem(**options), path)
        if scheme in _S3_SCHEMES:
            return OpenFolder(
                pyarrow.fs.S3FileSystem(**self._s3_options(authority)), authority + path
            )
        if scheme in _AZURE_SCHEMES:
            container, _, host = authority.partition("@")
            key = self.settings.get(f"fs.azure.account.key.{host}")
            return OpenFolder(
                pyarrow.fs.AzureFileSystem(host.partition(".")[0], account_key=key),
                container + path,
            )
        if scheme == "gs":
            project = self.settings.get("fs.gs.project.id")
            return OpenFolder(
                pyarrow.fs.GcsFileSystem(project_id=project), authority + path
            )
        filesystem, root = pyarrow.fs.FileSystem.from_uri(f"{scheme}://{authority}/")
        return OpenFolder(filesystem, root.rstrip("/") + path)

    def _s3_options(self, bucket: str) -> dict[str, str | bool]:
        def get_setting(name: str) -> str:
            return self.settings.get(
                f"fs.s3a.bucket.{bucket}.{name}"
            ) or self.settings.get(f"fs.s3a.{name}", "")

        return {
            option: get_setting(name)
            for name, option in _S3_OPTIONS.items()
            if get_setting(name)
        } | {
            "scheme": (
                "http" if get_setting("connection.ssl.enabled") == "false" else "https"
            ),
            "anonymous": get_setting("aws.credentials.provider")
            .strip()
            .endswith(".AnonymousAWSCredentialsProvider"),
        }


@dataclass(frozen=True)
class OpenFolder:
    """A folder on an Arrow filesystem."""

    filesystem: pyarrow.fs.FileSystem
    root: str

    def listing(self, recursive: bool) -> pa.Table:
        """List the folder's files with their relative ``file_path``, ``size_bytes`` and ``modified_at``."""
        entries = self.filesystem.get_file_info(
            pyarrow.fs.FileSelector(self.root, recursive=recursive)
        )
        files = [entry for entry in entries if entry.is_file]
        return pa.table(
            {
                "file_path": pa.array(
                    [file.path[len(self.root) :].lstrip("/") for file in files],
                    pa.string(),
                ),
                "size_bytes": pa.array([file.size for file in files], pa.int64()),
                "modified_at": pa.array(
                    [file.mtime for file in files], pa.timestamp("us", "UTC")
                ),
            }
        )

    def open(self, file_path: str) -> pa.NativeFile:
        """Open a file in the folder for random-access reads."""
        return self.filesystem.open_input_file(join(self.root, file_path))

    def prepare(self) -> None:
        """Create the folder and the sibling staging folder used by :meth:`create`."""
        self.filesystem.create_dir(self.root)
        self.filesystem.create_dir(f"{self.root}.drafts")

    @contextmanager
    def create(self, file_path: str) -> Iterator[pa.NativeFile]:
        """Stage a file and move it into place once complete, so a retried or lost task leaves no partial output."""
        staging_path = join(f"{self.root}.drafts", uuid.uuid4().hex)
        target_path = join(self.root, file_path)
        with self.filesystem.open_output_stream(
            staging_path, compression=None
        ) as stream:
            yield stream
        self.filesystem.create_dir(posixpath.dirname(target_path))
        self.filesystem.move(staging_path, target_path)
