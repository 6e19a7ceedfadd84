"""Classifies every archived object and moves those not needed for a restore to cold storage."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quotemill.plans.moves import companion_table_spec, move_rows
from quotemill.plans.restore import replay_loads
from quotemill.session import checkpoint
from quotemill.sources.documents import (
    DATASETS,
    OBJECT_STORE,
    Dataset,
    explode_documents,
    parse_documents,
)
from quotemill.warehouse.environment import Warehouse

COLD_LAYER = "cold"


def _classify_dataset_objects(objects: DataFrame, dataset: Dataset) -> DataFrame:
    documents = checkpoint(
        parse_documents(objects, dataset).filter("run_date IS NOT NULL")
    )
    restored = replay_loads(explode_documents(documents), dataset)
    verdict_sql = "if(records IS NULL, 'unreadable', if(count > 0, 'needed', 'spare'))"
    return documents.join(
        restored.groupBy("ticker", "run_date").count(), ["ticker", "run_date"], "left"
    ).selectExpr("object_key", f"{verdict_sql} AS verdict", "count")


def classify_objects(objects: DataFrame) -> DataFrame:
    """Return each object's classification (`verdict`), `rows_restored` and `size_bytes`.

    An object is 'stray' if its key does not parse as a dataset, ticker and date; 'unreadable' if
    its body does not match the dataset's schema; 'needed' if it contributes a row to a restore;
    and 'spare' otherwise.
    """
    classified = reduce(
        DataFrame.union,
        (_classify_dataset_objects(objects, dataset) for dataset in DATASETS.values()),
    )
    sizes = objects.selectExpr("object_key", "bigint(octet_length(body)) AS size_bytes")
    return sizes.join(classified, "object_key", "left").selectExpr(
        "object_key",
        "coalesce(verdict, 'stray') AS verdict",
        "coalesce(count, 0) AS rows_restored",
        "size_bytes",
    )


def prune_objects(warehouse: Warehouse) -> DataFrame:
    """Move unneeded objects from `OBJECT_STORE` to the `cold` layer; return all classifications.

    Pruning is idempotent and does not change restore results. Raises `RuntimeError` if any object
    ends up in both stores or in neither.
    """
    store = warehouse.table(OBJECT_STORE)
    objects_before = checkpoint(store.read().select("object_key", "modified_at"))
    classified = checkpoint(classify_objects(store.read()))
    reasons = classified.selectExpr("object_key", "nullif(verdict, 'needed') AS reason")
    join_keys = ["object_key"]
    move_rows(
        warehouse,
        OBJECT_STORE,
        COLD_LAYER,
        lambda df: df.join(reasons, join_keys),
        join_keys,
    )

    stores = (store, warehouse.table(companion_table_spec(OBJECT_STORE, COLD_LAYER)))
    objects_after = reduce(
        DataFrame.union,
        (table.read().select(*objects_before.columns) for table in stores),
    )
    stored_once = (
        objects_after.groupBy(*objects_before.columns)
        .count()
        .filter(col("count") == 1)
        .drop("count")
    )
    if misplaced_count := objects_before.subtract(stored_once).count():
        raise RuntimeError(f"{misplaced_count} objects are not in exactly one store")
    return classified
