import os
from pathlib import Path

import pytest

from keytally.session import build_session
from keytally.sources import scratch


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "3",
        # Results must not depend on the time zone or locale, so use ones likely to expose such bugs.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.driver.extraJavaOptions": "-Duser.language=tr -Duser.country=TR",
    }
    session = build_session("keytally-tests", local_cores=4, settings=settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables at each scale."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Simulate large-scale execution on small data: many tasks, small Arrow batches and shuffle joins."""
    configure(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        }
    )


@pytest.fixture
def shuffled_bytes(monkeypatch) -> list[int]:
    """Return a list that records the uncompressed size of each shuffle upstream of a scratch table."""
    sizes = []
    original_write_table = scratch.write_table

    def collect_shuffle_sizes(node) -> None:
        if node.nodeName() == "AdaptiveSparkPlan":
            collect_shuffle_sizes(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            collect_shuffle_sizes(node.plan())
        elif node.nodeName() == "Exchange":
            sizes.append(node.metrics().apply("dataSize").value())
        for i in range(node.children().size()):
            collect_shuffle_sizes(node.children().apply(i))

    def measure_and_write(df, path):
        execution = df._jdf.queryExecution()
        execution.toRdd().count()
        collect_shuffle_sizes(execution.executedPlan())
        return original_write_table(df, path)

    monkeypatch.setattr(scratch, "write_table", measure_and_write)
    return sizes
