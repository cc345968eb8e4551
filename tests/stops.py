"""Inject a failure at a chosen write step to simulate losing the cluster."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter

from marginwise.sources import files

# Table write steps, in order: write the data files, stage the version metadata, then commit.
WRITE_STEPS = {"parquet": DataFrameWriter, "write": files, "rename": files}


@contextmanager
def stopped(
    path_part: str = "", step: str = "rename", after: bool = False
) -> Iterator[None]:
    """Inject a failure at ``step`` for paths containing ``path_part`` and expect the job to raise.

    The failure occurs before the step runs, or just after it if ``after`` is true.
    """
    original = getattr(WRITE_STEPS[step], step)

    def fail_on_matching_path(*args, **kwargs):
        if not any(isinstance(arg, str) and path_part in arg for arg in args):
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(WRITE_STEPS[step], step, fail_on_matching_path)
        yield
