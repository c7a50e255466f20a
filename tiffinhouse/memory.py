"""Prevent driver memory from growing with the number of completed queries in a long-running job.

A completed query's plan, broadcasts and shuffle metadata stay in the JVM until Python releases its Py4J reference.
Those references sit in cycles that Python rarely garbage-collects. The JVM also retains most memory it has committed.
"""

import gc
import logging
import threading
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import lru_cache, partial

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

MIN_RELEASE_INTERVAL_SECONDS = 5
MAX_RELEASE_TIME_FRACTION = 0.05

# Percentage of the heap the JVM keeps free. With the defaults of 40 and 70, a heap that is a third full never shrinks.
HEAP_FREE_RATIO_OPTIONS = {"MinHeapFreeRatio": "10", "MaxHeapFreeRatio": "30"}

# Shrink the heap early if it exceeds this fraction of its maximum and has grown by this factor since the last shrink.
HEAP_FRACTION_THRESHOLD = 0.6
HEAP_GROWTH_THRESHOLD = 1.5

# Driver heap budget per concurrent load, for planning queries and building broadcasts.
HEAP_BYTES_PER_LOAD = 240 * 2**20

_next_release = 0.0
_shrunk_heap = 0


def max_concurrent_loads(spark: SparkSession) -> int:
    """Return the number of concurrent loads that fit in the driver's JVM heap."""
    _, max_bytes = _get_heap_bytes(spark)
    return max(max_bytes // HEAP_BYTES_PER_LOAD, 1)


@contextmanager
def releasing_memory(spark: SparkSession) -> Iterator[None]:
    """Periodically release memory held by completed queries while the context is active.

    All contexts share one schedule, which backs off when the JVM is busy. That is also when memory grows fastest, so
    on a cluster an oversized heap is shrunk immediately, and the cheap native heap trim runs on every poll.
    """
    stop_event = threading.Event()

    def run_release_loop() -> None:
        on_cluster = _is_on_cluster(spark)
        while not stop_event.wait(0.5):
            if time.monotonic() >= _next_release or (
                on_cluster and _should_shrink_heap(spark)
            ):
                _release_memory(spark)
            elif on_cluster:
                with _suppress_jvm_errors():
                    _get_native_heap_trimmer(spark)()

    with ThreadPoolExecutor(1) as pool:
        release_future = pool.submit(run_release_loop)
        try:
            yield
        finally:
            stop_event.set()
    release_future.result()


def _release_memory(spark: SparkSession) -> None:
    global _next_release, _shrunk_heap
    start_time = time.monotonic()
    _next_release = start_time + MIN_RELEASE_INTERVAL_SECONDS
    gc.collect()
    # In local mode, tasks run in the driver JVM, where they need the heap and trigger garbage collection anyway.
    if _is_on_cluster(spark):
        shrink_jvm(spark)
        _shrunk_heap, _ = _get_heap_bytes(spark)
    _next_release = max(
        _next_release,
        start_time + (time.monotonic() - start_time) / MAX_RELEASE_TIME_FRACTION,
    )


def _is_on_cluster(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] != "local"


def _get_heap_bytes(spark: SparkSession) -> tuple[int, int]:
    """Return the committed and maximum JVM heap sizes in bytes."""
    runtime = _get_jvm_runtime(spark)
    return runtime.totalMemory(), runtime.maxMemory()


@lru_cache(maxsize=1)
def _get_jvm_runtime(spark: SparkSession):
    return spark._jvm.java.lang.Runtime.getRuntime()


def _should_shrink_heap(spark: SparkSession) -> bool:
    committed_bytes, max_bytes = _get_heap_bytes(spark)
    return committed_bytes > max(
        max_bytes * HEAP_FRACTION_THRESHOLD, _shrunk_heap * HEAP_GROWTH_THRESHOLD
    )


def shrink_jvm(spark: SparkSession) -> None:
    """Run JVM garbage collection, which triggers Spark's ContextCleaner, and return unused memory to the OS.

    Also applies `HEAP_FREE_RATIO_OPTIONS` for the life of the JVM, unless either option was set explicitly.
    """
    spark._jvm.java.lang.System.gc()
    with _suppress_jvm_errors():
        _set_heap_free_ratios(spark)
        _get_native_heap_trimmer(spark)()


@contextmanager
def _suppress_jvm_errors() -> Iterator[None]:
    try:
        yield
    except (Py4JError, PySparkException) as error:
        log.debug("This JVM does not hand memory back: %s", error)


def _set_heap_free_ratios(spark: SparkSession) -> None:
    java_lang = spark._jvm.java.lang
    bean_class = java_lang.Class.forName("com.sun.management.HotSpotDiagnosticMXBean")
    diagnostic_bean = java_lang.management.ManagementFactory.getPlatformMXBean(
        bean_class
    )
    if all(
        diagnostic_bean.getVMOption(name).getOrigin().name() == "DEFAULT"
        for name in HEAP_FREE_RATIO_OPTIONS
    ):
        for name, percent in HEAP_FREE_RATIO_OPTIONS.items():
            diagnostic_bean.setVMOption(name, percent)


@lru_cache(maxsize=1)
def _get_native_heap_trimmer(spark: SparkSession) -> Callable[[], object]:
    """Return a callable equivalent to `jcmd System.trim_native_heap`.

    Uses reflection because Py4J can only resolve `invoke` on the public `MBeanServer` interface.
    """
    jvm = spark._jvm
    methods = jvm.java.lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    arguments = spark.sparkContext._gateway.new_array(
        jvm.java.lang.Object, invoke_method.getParameterCount()
    )
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    return partial(
        invoke_method.invoke,
        jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
        arguments,
    )
