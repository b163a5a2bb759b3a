import os
from pathlib import Path

import pytest

from moodmill.operators.joins import BROADCAST_LIMIT_SETTING
from moodmill.plans.data_folder import (
    fit_and_save_hashed_model,
    fit_and_save_word_model,
)
from moodmill.session import build_session, default_settings
from moodmill.storage.runs import Run
from tests import brute_force
from tests.odd_rows import write_with_edge_case_rows
from tests.support import read_rows


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # A UTC+05:45 offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root, tmp_path_factory):
    """Path to the smallest dataset, with edge-case rows added to every table."""
    tables_dir = tmp_path_factory.mktemp("tables")
    write_with_edge_case_rows(data_root / "sf0.001", tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session")
def medium_dir(data_root):
    """Path to a dataset large enough for statistical assertions."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def stop_words(data_dir):
    return tuple(sorted(row["word"] for row in read_rows(data_dir, "stop_words")))


@pytest.fixture(scope="session")
def training_posts(data_dir, stop_words):
    """(label, tokens) pairs for all training posts, computed by the reference implementation."""
    return brute_force.build_labeled_examples(
        read_rows(data_dir, "labeled_posts"), stop_words
    )


@pytest.fixture(scope="session")
def hashed_model(spark, data_dir):
    """Path to a saved hashed model. Tests must not modify it."""
    return fit_and_save_hashed_model(spark, data_dir)


@pytest.fixture(scope="session")
def word_model(spark, data_dir):
    """Path to a saved word model. Tests must not modify it."""
    return fit_and_save_word_model(spark, data_dir)


@pytest.fixture
def without_broadcasts(spark):
    """Disable broadcast joins so that every join uses its large-table strategy."""
    settings = {
        BROADCAST_LIMIT_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with default_settings(spark, settings):
        yield


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every table written during the test."""
    plans, original_write_table = [], Run.write_table

    def capture_plan(run, name, df, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write_table(run, name, df, **options)

    monkeypatch.setattr(Run, "write_table", capture_plan)
    return plans
