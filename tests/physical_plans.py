"""Helpers for inspecting and validating Spark physical plans."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

_ACTIONS = ("checkpoint", "collect", "count", "isEmpty", "toArrow")


def get_physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as text, including adaptive execution changes if an action has run."""
    return rows._jdf.queryExecution().executedPlan().toString()


def assert_scalable_plan(rows: DataFrame) -> None:
    """Fail on Cartesian or nested loop joins, row-at-a-time Python UDFs and global windows.

    A global window is allowed if the plan also has a top-k limit.
    """
    plan = get_physical_plan(rows)
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan), plan
    if re.search(
        r"Window .*\n(.*Sort .*\n)?(.*QueryStage.*\n)?.*Exchange SinglePartition", plan
    ):
        assert "TakeOrderedAndProject" in plan, plan


@contextmanager
def every_plan_checked() -> Iterator[None]:
    """Run ``assert_scalable_plan`` on every DataFrame that is collected, checkpointed or written."""

    def wrap_with_plan_check(action: Callable) -> Callable:
        def wrapper(self, *args, **kwargs):
            assert_scalable_plan(
                self._df if isinstance(self, DataFrameWriter) else self
            )
            return action(self, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for cls, method_names in (
            (DataFrame, _ACTIONS),
            (DataFrameWriter, ("parquet", "csv", "text")),
        ):
            for name in method_names:
                patch.setattr(cls, name, wrap_with_plan_check(getattr(cls, name)))
        yield
