"""Tests for how input files are distributed across read partitions."""

from pyspark.sql.functions import spark_partition_id

from mirante.sources import delimited
from mirante.sources.tree import FileTree
from tests.builders import write_files


def test_partition_count_depends_on_total_size_not_file_count(
    spark, tmp_path, monkeypatch
):
    root = write_files(
        tmp_path, {f"{number}.csv": f"n\n{number}" for number in range(600)}
    )
    reader = delimited.DelimitedFiles(FileTree(spark, root, ""))

    def count_partitions() -> int:
        records = (
            reader.read({"n": "n"}, types={"n": "int"})
            .select("n", spark_partition_id())
            .collect()
        )
        assert sorted(number for number, _ in records) == list(range(600))
        return len({partition_id for _, partition_id in records})

    assert count_partitions() == 2
    monkeypatch.setattr(delimited, "TASK_BYTES", 2**20)
    assert count_partitions() == 5
