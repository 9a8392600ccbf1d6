"""Tables written on the way to a result."""

import os

import pytest

from rowsmith.llm.storage import Steps
from rowsmith.session import checkpoint_root


def folders(spark, purpose):
    return [f for f in os.listdir(checkpoint_root(spark).removeprefix("file://"))
            if f.startswith(f"rowsmith-{purpose}-")]


def test_a_step_replaces_the_one_before_and_can_read_it(spark):
    steps = Steps(spark)
    first = steps.store(spark.range(3), "replaced")
    second = steps.store(first.selectExpr("id + 1 AS id"), "replaced")
    assert sorted(r.id for r in second.collect()) == [1, 2, 3]
    assert len(folders(spark, "replaced")) == 1
    steps.remove("replaced", "never written")
    assert folders(spark, "replaced") == []


def test_a_failed_step_leaves_the_one_before(spark):
    steps = Steps(spark)
    first = steps.store(spark.range(3), "kept")
    with pytest.raises(Exception, match="made up"):
        steps.store(first.selectExpr("raise_error('made up') AS id"), "kept")
    assert first.count() == 3
    steps.remove("kept")
