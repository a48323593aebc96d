import os
from pathlib import Path

import pytest

from tests import made_up
from tillhouse.session import build_session
from tillhouse.sources import files
from tillhouse.sources.landing import LandingFolder
from tillhouse.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.checking")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the JVM's optimising JIT compiler. Without its native library,
        # Hadoop spawns a process for every file it writes.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
            "-Djdk.lang.Process.launchMechanism=VFORK"
        ),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("tillhouse-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample extracts."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_extract(tmp_path_factory) -> str:
    return made_up.write_extract(
        tmp_path_factory.mktemp("odd"), **made_up.generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_extract(tmp_path_factory) -> str:
    return made_up.write_extract(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house [1]"))


@pytest.fixture
def landing(spark, tmp_path) -> LandingFolder:
    root = tmp_path / "landing zone +1"
    root.mkdir()
    return LandingFolder(spark, str(root))


@pytest.fixture
def configure(spark):
    """Override Spark session settings and restore them after the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_tasks(configure):
    """Disable AQE partition coalescing so small inputs use all shuffle partitions, as large inputs would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def crash_before_commit(monkeypatch):
    """Make the next commit of the named table fail, after its rows have been written."""
    original_create_text = files.create_text
    tables_to_fail = set()

    def create_text_or_fail(spark, path: str, text: str) -> None:
        table = Path(path).parents[1].name
        if table in tables_to_fail:
            tables_to_fail.remove(table)
            raise OSError(f"made-up crash at {table}")
        original_create_text(spark, path, text)

    monkeypatch.setattr(files, "create_text", create_text_or_fail)
    return tables_to_fail.add
