"""File helpers built on the Hadoop FileSystem API, so they work on any file system Spark can read."""

from uuid import uuid4

from pyspark.sql import SparkSession

# Folders created by ``create_folder`` in this run. Nothing outside them is ever deleted.
_CREATED_FOLDERS: set[str] = set()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if the folder does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Atomically create a small text file. The path must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(
        spark, f"{hadoop_path.getParent().toString()}/.draft-{uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path.toString(), path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder within its file system. The target must not already exist."""
    fs, target_path = _get_fs_and_path(spark, target)
    if not fs.exists(target_path.getParent()):
        fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, source)[1], target_path
    ):
        raise FileExistsError(target)


def create_folder(spark: SparkSession, parent: str, label: str, temporary: bool) -> str:
    """Create a uniquely named folder under ``parent``. Temporary folders are deleted when the application exits."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{parent}/{label}-{uuid4().hex}")
    fs.mkdirs(hadoop_path)
    if temporary:
        fs.deleteOnExit(hadoop_path)
    _CREATED_FOLDERS.add(folder := fs.makeQualified(hadoop_path).toString())
    return folder


def remove_if_owned(spark: SparkSession, path: str) -> None:
    """Delete a folder created by ``create_folder`` in this run, or a direct child of one. Ignore any other path."""
    path = qualify_path(spark, path)
    if path in _CREATED_FOLDERS or path.rpartition("/")[0] in _CREATED_FOLDERS:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)
