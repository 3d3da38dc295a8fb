from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame


@pytest.fixture
def plan(capsys: pytest.CaptureFixture) -> Callable[[DataFrame], str]:
    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain
