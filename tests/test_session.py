"""Tests for running Spark actions concurrently."""

from threading import Barrier

import pytest

from meterlens.session import run_concurrently


def test_actions_inherit_isolated_copies_of_local_properties(spark):
    sc, barrier = spark.sparkContext, Barrier(2)

    def action(name: str):
        sc.setLocalProperty("own", name)
        barrier.wait(timeout=60)
        return sc.getLocalProperty("inherited"), sc.getLocalProperty("own")

    sc.setLocalProperty("inherited", "yes")
    results = run_concurrently(spark, lambda: action("a"), lambda: action("b"))
    assert results == [("yes", "a"), ("yes", "b")]


def test_exception_is_raised_after_other_actions_complete(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
