"""Helpers for Hadoop-compatible file systems and shared scratch storage for intermediate data."""

import tempfile
import uuid
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path on a Hadoop-compatible file system."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def size(self) -> int:
        """Return the total size of the folder's contents in bytes."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        fs, path = self._resolve()
        fs.mkdirs(path)

    def read_text(self) -> str:
        """Read a small file as text."""
        fs, path = self._resolve()
        with closing(fs.open(path)) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        fs, path = self._resolve()
        with closing(fs.create(path, False)) as stream:
            stream.write(text.encode())

    def rename_to(self, target: "Folder") -> None:
        """Rename the folder to ``target``, which must not exist."""
        fs, path = self._resolve()
        _, destination = target._resolve()
        if fs.exists(destination) or not fs.rename(path, destination):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def _resolve(self):
        sc = self.spark.sparkContext
        path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


class ManagedFolder(Folder):
    """A folder created and named by this application. Only managed folders are ever deleted."""

    def remove(self) -> None:
        """Delete the folder recursively."""
        fs, path = self._resolve()
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)


def get_shared_root(spark: SparkSession) -> str:
    """The folder that all executors share, ``spark.checkpoint.dir``, made ready for checkpoints.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="listing-ledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Create a new folder under the shared root. It is deleted when the application exits."""
    folder = ManagedFolder(
        spark, f"{get_shared_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    )
    fs, path = folder._resolve()
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


def resolve_output_folder(spark: SparkSession, path: str | None, prefix: str) -> Folder:
    """Return the folder at ``path``, or a scratch folder if it is None because only the job's result is needed."""
    return create_scratch_folder(spark, prefix) if path is None else Folder(spark, path)
