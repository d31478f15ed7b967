import pytest

from tests.llm.support import uses_python
from tests.support import get_executed_plan
from tillstar.llm.queries import production_encoder
from tillstar.scratch import Workspace


@pytest.fixture(scope="session")
def encoder():
    return production_encoder()


@pytest.fixture
def built_ins_only(monkeypatch):
    """Fail the test if a DataFrame passed to `Workspace.save` would run Python on the executors."""
    original_save = Workspace.save

    def save_with_plan_check(workspace, df, *args):
        assert not uses_python(get_executed_plan(df))
        return original_save(workspace, df, *args)

    monkeypatch.setattr(Workspace, "save", save_with_plan_check)
