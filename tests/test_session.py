from functools import partial
from threading import Barrier

import pytest

from fleetlens.session import run_concurrently


def test_concurrent_actions_inherit_job_properties_without_sharing_them(spark):
    sc, write_barrier = spark.sparkContext, Barrier(2)

    def action(owner):
        inherited_owner = sc.getLocalProperty("owner")
        sc.setLocalProperty("owner", owner)
        write_barrier.wait(timeout=30)
        return inherited_owner, sc.getLocalProperty("owner")

    sc.setLocalProperty("owner", "caller")
    results = run_concurrently(
        spark, partial(action, "first"), partial(action, "second")
    )
    sc.setLocalProperty("owner", None)
    assert results == [("caller", "first"), ("caller", "second")]


def test_action_error_is_raised_after_other_actions_complete(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
