"""Spark session creation and helpers for temporary configs, caching and concurrent actions."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def build_session(
    app_name: str, master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session for the CLI. Cluster and storage settings come from ``spark-submit``.

    Results do not depend on the session time zone; UTC only makes displayed times match the data.
    """
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Streams rebuild their plans for every micro-batch, and capturing call sites adds overhead.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A single batch generates more classes than the default codegen cache size of 100.
        "spark.sql.codegen.cache.maxEntries": "1000",
    }
    builder = SparkSession.builder.appName(app_name).config(
        map={**defaults, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def temporary_sql_conf(
    spark: SparkSession, overrides: Mapping[str, str | int]
) -> Iterator[None]:
    """Override SQL configs within the context and restore the previous values on exit."""
    previous_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def temporary_sql_defaults(
    spark: SparkSession, defaults: Mapping[str, str | int]
) -> AbstractContextManager[None]:
    """Apply ``temporary_sql_conf`` only to configs that are not already set in the session."""
    unset = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    return temporary_sql_conf(spark, unset)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` and unpersist it on exit. Lost blocks are recomputed from lineage."""
    # Without this, the cached DataFrame keeps every shuffle partition, regardless of data size.
    coalesce_conf = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with temporary_sql_defaults(df.sparkSession, coalesce_conf):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def cached_all(dfs: Iterable[DataFrame]) -> Iterator[None]:
    """Cache multiple DataFrames with ``cached`` and unpersist them on exit."""
    with ExitStack() as stack:
        for df in dfs:
            stack.enter_context(cached(df))
        yield


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so that none waits on another's stragglers.

    Returns their results. All actions finish before this returns or raises. They inherit the
    caller's job group, so stopping a stream cancels them too.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
