"""Helpers for inspecting the physical plans of a job's intermediate and result DataFrames."""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql.classic.dataframe import DataFrame

FORBIDDEN_OPERATORS = {"CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"}


def explain_plan(frame: DataFrame) -> str:
    """Return the ``explain("formatted")`` output without using stdout, which is shared across threads."""
    return frame.sparkSession._jvm.PythonSQLUtils.explainString(
        frame._jdf.queryExecution(), "formatted"
    )


def get_plan_operators(frame: DataFrame) -> list[tuple[str, str]]:
    """Return the name and details of each operator in the physical plan."""
    return re.findall(r"^\(\d+\) (\w+)(.*(?:\n.+)*)", explain_plan(frame), re.MULTILINE)


def get_operator_names(frame: DataFrame) -> list[str]:
    return [name for name, _ in get_plan_operators(frame)]


def assert_sound(frame: DataFrame) -> None:
    assert not FORBIDDEN_OPERATORS & set(get_operator_names(frame)), explain_plan(frame)


@contextmanager
def watching_computed_frames(look_at: Callable[[DataFrame], None]) -> Iterator[None]:
    """Call ``look_at`` on each DataFrame before it is written, checkpointed or collected."""

    def wrap_action(action: Callable) -> Callable:
        return lambda frame, *args: look_at(frame) or action(frame, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "write", property(wrap_action(DataFrame.write.fget)))
        for name in ("checkpoint", "collect"):
            patch.setattr(DataFrame, name, wrap_action(getattr(DataFrame, name)))
        yield


def capture_job_operators(job: Callable[[], DataFrame]) -> list[tuple[str, str]]:
    """Run a job and return the plan operators of every DataFrame it materializes, plus those of its result."""
    operators = []
    with watching_computed_frames(
        lambda frame: operators.extend(get_plan_operators(frame))
    ):
        result_df = job()
    return operators + get_plan_operators(result_df)
