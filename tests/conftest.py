"""Shared fixtures for the Spark session and the input tables."""

import json
import os
from pathlib import Path

import pytest

from meterlake.plans.sensor_lake import Lake
from meterlake.session import start_session
from tests.odd_tables import write_edge_case_tables
from tests.support import LARGE_SCALE_SETTINGS, Task


@pytest.fixture(scope="session")
def spark():
    """Provide a non-UTC session to expose time zone dependencies. Failed tasks are retried once."""
    conf = {
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    with start_session("meterlake tests", conf) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture
def configure(spark):
    """Provide a function that overrides session settings for the duration of a test."""
    original_values = {}

    def set_conf(key, value):
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def tasks_of(spark, tmp_path_factory):
    """Provide a function that runs a job with its own event log and returns its result and task metrics."""
    sc, jvm = spark._jsc.sc(), spark._jvm

    def run_with_task_metrics(job):
        log_dir = tmp_path_factory.mktemp("events")
        conf = (
            sc.getConf()
            .set("spark.eventLog.compress", "false")
            .set("spark.eventLog.rolling.enabled", "false")
        )
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "job",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir.as_uri()),
            conf,
            sc.hadoopConfiguration(),
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            result = job()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (log_dir / "job").read_bytes().splitlines())
        return result, [
            Task.of(event["Task Metrics"])
            for event in events
            if "Task Metrics" in event
        ]

    return run_with_task_metrics


@pytest.fixture
def at_scale(configure):
    for key, value in LARGE_SCALE_SETTINGS.items():
        configure(key, value)


@pytest.fixture(params=["small", "at_scale"])
def any_scale(request):
    """Run a test with both the default and the large-scale settings."""
    if request.param == "at_scale":
        request.getfixturevalue("at_scale")


@pytest.fixture(scope="session")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(edge_case_dir)
    return str(edge_case_dir)


@pytest.fixture
def lake(tmp_path):
    return Lake.under(str(tmp_path))
