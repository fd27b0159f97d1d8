"""Tests that completed stages are checkpointed and interrupted stages are recomputed."""

import pytest
from pyspark.sql import functions as F

from rowtide.llm.stages import StageCheckpoints
from tests.llm.corpus import collect_sorted_rows


def test_reuses_only_completed_checkpoints(spark, tmp_path):
    def run_stage(compute):
        return StageCheckpoints(spark, str(tmp_path), "/corpus").obtain(
            "numbers", compute
        )

    with pytest.raises(Exception, match="interrupted"):
        run_stage(
            lambda: spark.range(9).filter(
                F.assert_true(F.col("id") < 8, "interrupted").isNull()
            )
        )
    assert collect_sorted_rows(run_stage(lambda: spark.range(2))) == [(0,), (1,)]
    assert collect_sorted_rows(run_stage(lambda: pytest.fail("computed again"))) == [
        (0,),
        (1,),
    ]


def test_rejects_checkpoints_from_different_input(spark, tmp_path):
    StageCheckpoints(spark, str(tmp_path), "/corpus")
    StageCheckpoints(spark, str(tmp_path), "file:/corpus/")
    with pytest.raises(ValueError, match="holds the results for file:/corpus"):
        StageCheckpoints(spark, str(tmp_path), "/other")
