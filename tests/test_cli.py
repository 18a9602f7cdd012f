"""End-to-end CLI tests, from landed pages to output results."""

import json

import pytest

from docklens.catalog import get_all_queries
from docklens.cli import main
from docklens.schemas import (
    CAPTURED_HISTORY_SCHEMA,
    CAPTURED_STATE_SCHEMA,
    MESSAGES_SCHEMA,
    PAGES_SCHEMA,
)
from tests.builders import at, stored
from tests.compare import values


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a command in the test Spark session and returns its stdout."""

    def run_command(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_baseline_monitor_requires_warehouse_option(run, tmp_path):
    with pytest.raises(SystemExit, match="--warehouse"):
        run(
            "monitor",
            "unusual-readings",
            tmp_path / "monitor",
            "--topic",
            tmp_path / "topic",
        )
