"""Force large-data code paths on small inputs: disable broadcast joins and use many blocks, salts and passes."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from mirante.operators import neighbours, ordered, similarity, sizing
from mirante.session import overridden
from mirante.sources import archives, tree, workbooks


@contextmanager
def plans_for_large_data(spark: SparkSession) -> Iterator[None]:
    with pytest.MonkeyPatch.context() as patch, overridden(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        patch.setattr(sizing, "BROADCAST_BYTES", -1)
        patch.setattr(sizing, "MIN_SPLIT_BYTES", 0)
        patch.setattr(ordered, "BLOCK_ROWS", 4)
        patch.setattr(similarity, "SALT_ROWS", 2)
        patch.setattr(neighbours, "TILE_ITEMS", 6)
        patch.setattr(neighbours, "TILE_FEATURES", 3)
        patch.setattr(tree, "FOLDERS_PER_TURN", 1)
        patch.setattr(archives, "BUFFERED_BYTES", 0)
        patch.setattr(workbooks, "SMALL_STRINGS_BYTES", 0)
        patch.setattr(workbooks, "BLOCK_ROWS", 3)
        yield
