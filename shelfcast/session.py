"""Helpers for creating a Spark session, overriding its config and running actions concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # AQE broadcasts a join side that turns out to be small at runtime, and otherwise splits skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every expression doubles the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_PARALLEL_ACTIONS = 8

_conf_overrides: dict[tuple[SparkSession, str], tuple[str | None, int]] = {}
_conf_lock = Lock()


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. The jobs also run on any other session."""
    builder = SparkSession.builder.appName("shelfcast").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, values: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block.

    Overrides are reference-counted, so other threads may set the same values concurrently; the last one
    to exit restores the original values.
    """
    with _conf_lock:
        for key, value in values.items():
            original_value, ref_count = _conf_overrides.get((spark, key)) or (
                spark.conf.get(key, None),
                0,
            )
            _conf_overrides[spark, key] = original_value, ref_count + 1
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _conf_lock:
            for key in values:
                original_value, ref_count = _conf_overrides.pop((spark, key))
                if ref_count > 1:
                    _conf_overrides[spark, key] = original_value, ref_count - 1
                elif original_value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original_value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
