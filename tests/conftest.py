"""Session-scoped fixtures for the shared Spark session and plans built on the sample tables."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from starsift.plans.corpus import CorpusPlan
from starsift.plans.issues import IssuePlan
from starsift.plans.topics import TopicPlan
from starsift.plans.warehouse import WarehousePlan
from starsift.session import build_session
from starsift.sources.inputs import Inputs
from tests.support import REFERENCE_SETTINGS, SqlTables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # Tests run many short queries on small datasets, so favour fast JVM warm-up over peak throughput.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("starsift tests", conf)
    yield session
    session.stop()


def _sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_data_dir() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def stated(data_dir) -> SqlTables:
    return SqlTables(data_dir)


@pytest.fixture(scope="session")
def small(small_data_dir) -> SqlTables:
    return SqlTables(small_data_dir)


@pytest.fixture(scope="session")
def warehouse(spark, data_dir) -> WarehousePlan:
    return WarehousePlan(Inputs(spark, data_dir), REFERENCE_SETTINGS)


@pytest.fixture(scope="session")
def corpus(warehouse) -> CorpusPlan:
    plan = CorpusPlan(warehouse)
    for name in ("modeling_scope", "review_documents", "cleaned_documents"):
        plan.reused(name)
    return plan


@pytest.fixture(scope="session")
def topics(corpus) -> TopicPlan:
    return TopicPlan(corpus)


@pytest.fixture(scope="session")
def issues(corpus) -> IssuePlan:
    plan = IssuePlan(corpus)
    for name in ("matched_documents", "rule_reviews", "all_matches"):
        plan.reused(name)
    return plan
