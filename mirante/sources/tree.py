"""List and read input files in a directory tree.

Spark's built-in readers ignore names that start with a dot or an underscore, but input files must be ingested
regardless of name. Tasks therefore list and read them through Arrow's file systems, which support local disks, HDFS
and common object stores.
"""

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from copy import copy
from fnmatch import fnmatchcase
from functools import cached_property, partial, reduce

from pyarrow.fs import FileSelector, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, timestamp_micros

from mirante import folders
from mirante.operators.tasks import observe_row_count, repartition_for_compute
from mirante.sources.storage import open_file, open_file_system
from mirante.sources.unpacking import unpack
from mirante.workspace import materialize

# Maximum number of folders a task lists breadth-first from one starting point before returning the rest. On an
# object store, listing this many takes about as long as redistributing the remaining folders.
FOLDERS_PER_TURN = 32

_LISTING_SCHEMA = "file_path string, is_folder boolean, size bigint, changed bigint"


def _walk(root: str, glob: str, turn: int, start: str) -> Iterator[dict]:
    """List up to ``turn`` folders breadth-first from ``start``, yielding matching files, then unvisited folders."""
    (fs, base_path), queue = open_file_system(root), deque([start])
    while queue and (turn := turn - 1) >= 0:
        for entry in fs.get_file_info(
            FileSelector(f"{base_path}/{queue.popleft()}".rstrip("/"))
        ):
            path = entry.path[len(base_path) + 1 :]
            if entry.type == FileType.Directory:
                queue.append(path)
            elif entry.is_file and fnmatchcase(entry.base_name, glob):
                yield {
                    "file_path": path,
                    "is_folder": False,
                    "size": entry.size,
                    "changed": entry.mtime_ns // 1000,
                }
    yield from ({"file_path": path, "is_folder": True} for path in queue)


class FileTree:
    """Files with names matching ``glob``, found recursively in one or more subfolders (``areas``) of ``root``.

    Paths are relative to ``root``. The area ``""`` selects the entire tree.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        areas: str | Sequence[str],
        glob: str = "*",
    ):
        self._areas = [areas] if isinstance(areas, str) else list(areas)
        for area in self._areas:
            if not folders.exists(spark, f"{root}/{area}"):
                raise FileNotFoundError(f"{root}/{area} does not exist.")
        self._spark = spark
        self._glob = glob
        self.root = folders.qualify_path(spark, root)

    @cached_property
    def listing(self) -> DataFrame:
        """List each ``file_path`` with its ``size`` and modification time (``received_at``).

        Runs a distributed breadth-first traversal that repartitions the frontier of unvisited folders on each
        iteration, so the work is parallelized at whatever depth the tree branches. Paths are range-partitioned, so a
        scan for one area can skip the listing partitions that contain only other areas.
        """
        walk = partial(_walk, self.root, self._glob, FOLDERS_PER_TURN)
        listings = []
        frontier = self._spark.sql(
            "SELECT explode(:areas) AS folder", {"areas": self._areas}
        )
        while True:
            entries, get_unvisited_count = observe_row_count(
                unpack(frontier, walk, _LISTING_SCHEMA, "folder"), col("is_folder")
            )
            listings.append(materialize(entries, "listing"))
            if not get_unvisited_count():
                break
            frontier = repartition_for_compute(
                listings[-1].where("is_folder").selectExpr("file_path AS folder"),
                "folder",
                by_range=True,
            )
        received_at = (
            timestamp_micros("changed").cast("timestamp_ntz").alias("received_at")
        )
        return (
            reduce(DataFrame.union, listings)
            .where("NOT is_folder")
            .select("file_path", "size", received_at)
        )

    def where(self, condition: Column) -> "FileTree":
        """Return a tree filtered by ``condition``, reusing the cached listing."""
        filtered_tree = copy(self)
        filtered_tree.listing = self.listing.where(condition)
        return filtered_tree

    def part(self, area: str, suffix: str) -> "FileTree":
        """Return a tree of the files under ``area`` whose names end with ``suffix``."""
        return self.where(
            col("file_path").startswith(f"{area}/") & col("file_path").endswith(suffix)
        )

    def read(
        self,
        files: DataFrame,
        decoder: Callable[..., Iterable[dict]],
        schema: str,
        *arg_columns: str,
    ) -> DataFrame:
        """Decode each ``file_path`` in ``files``, returning one row per record along with the input columns.

        ``decoder`` receives the open stream followed by the row's values for ``arg_columns``.
        """
        root = self.root

        def decode_file(request: dict) -> Iterator[dict]:
            with open_file(root, request.pop("file_path")) as stream:
                yield from decoder(stream, *request.values())

        requests = repartition_for_compute(files, "file_path", *arg_columns).withColumn(
            "_request", struct("file_path", *arg_columns)
        )
        return unpack(requests, decode_file, schema, "_request")

    def binaries(self) -> DataFrame:
        """Read whole files as ``file_path``, ``received_at`` and ``content``, for non-splittable formats."""
        return self.read(
            self.listing.drop("size"),
            lambda stream: [{"content": stream.read()}],
            "content binary",
        )
