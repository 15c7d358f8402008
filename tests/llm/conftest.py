"""A physical plan check applied to all corpus operators under test."""

from collections.abc import Iterator

import pytest

from poolscope.llm import frames
from poolscope.runtime import in_few_files


def final_stage_operators(node) -> Iterator[str]:
    """Yield the names of a physical plan's operators downstream of its last shuffles."""
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        yield from final_stage_operators(node.executedPlan())
    elif "Exchange" not in name:
        yield name
        children = node.children()
        for i in range(children.size()):
            yield from final_stage_operators(children.apply(i))


@pytest.fixture(autouse=True)
def python_stages_keep_all_their_tasks(monkeypatch):
    """Reject Arrow/Pandas UDFs in a stage that writes few files: it has few tasks at any input size."""

    def checked_in_few_files(df):
        operators = list(final_stage_operators(df._jdf.queryExecution().executedPlan()))
        assert not [
            op for op in operators if "Arrow" in op or "Pandas" in op
        ], operators
        return in_few_files(df)

    monkeypatch.setattr(frames, "in_few_files", checked_in_few_files)
