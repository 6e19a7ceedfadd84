"""Session defaults, the cluster's shared directory, and concurrent Spark actions."""

import pickle
import tempfile
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from quotemill.schemas import Columns, to_ddl

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_UNKNOWN_SIZE_BYTES = 2**63 - 1

# Approximate ratio of in-memory to on-disk size in a chain of sorts and aggregations.
_MEMORY_EXPANSION_FACTOR = 32

# None of these affect results, so the library also works with an externally created session.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A small batch can span many table partitions, which one coalesced task would write serially.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("quotemill")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory that all executors share and that survives executor loss.

    This is the session's `spark.checkpoint.dir`. It may be unset only in local mode, which falls
    back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="quotemill-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate. It runs no job, but is far too high after a join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_by_size(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` for a memory-intensive step, such as chained sorts.

    Spark would size partitions by compressed shuffle bytes, putting millions of narrow rows in
    each. Scaling the partition count with the input size keeps the data per task bounded.
    """
    spark = df.sparkSession
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    input_bytes = sum(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    if input_bytes < _UNKNOWN_SIZE_BYTES:
        num_tasks = (
            input_bytes
            * _MEMORY_EXPANSION_FACTOR
            // spark._jconf.filesMaxPartitionBytes()
        )
    else:
        num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(num_tasks, spark.sparkContext.defaultParallelism), *keys)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory so that later reads survive executor loss."""
    spark = df.sparkSession
    get_shared_dir(spark)
    checkpointed_df = df.checkpoint()
    if estimate_size_bytes(checkpointed_df) <= _UNKNOWN_SIZE_BYTES:
        return checkpointed_df
    # A checkpoint inherits its plan's size estimate, and every join multiplies estimates. In a loop
    # they would grow until planning stalls, so rebuild the DataFrame to reset an inflated estimate.
    java_rdd = checkpointed_df._jdf.queryExecution().toRdd()
    schema = checkpointed_df._jdf.schema()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(java_rdd, schema, False), spark
    )


class _PickleByValueWrapper:
    """Unpickles as the wrapped value, even where this package is not installed."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size to the Python workers, with its class definitions."""
    return spark.sparkContext.broadcast(_PickleByValueWrapper(value))


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], columns: Columns
) -> DataFrame:
    """Create a DataFrame from a few rows, using Arrow to avoid starting Python workers."""
    table = pa.table({name: [row[i] for row in rows] for i, name in enumerate(columns)})
    return spark.createDataFrame(table, to_ddl(columns))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently so that small jobs do not leave the cluster idle.

    Returns their results in order. If one fails, its error is raised after all have finished.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
