"""Crash-safe, idempotent row moves between tables."""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from quotemill.operators.sieve import KeyBloomFilter
from quotemill.session import checkpoint
from quotemill.warehouse.environment import Warehouse
from quotemill.warehouse.layout import TableSpec

# Adds a `reason` column: why the row should be moved, or null to retain it.
Marker = Callable[[DataFrame], DataFrame]


def companion_table_spec(spec: TableSpec, layer: str) -> TableSpec:
    """Return the spec of the table in `layer` for rows moved out of `spec`, with their `reason`."""
    return replace(
        spec, layer=layer, columns={**spec.columns, "reason": "string"}, defaults={}
    )


def move_rows(
    warehouse: Warehouse,
    spec: TableSpec,
    layer: str,
    mark_rows: Marker,
    keys: Sequence[str] = (),
) -> None:
    """Move the marked rows of a partitioned table, unchanged, to its companion table in `layer`.

    The target is written first and receives only the rows it is missing, so a rerun after a crash
    at any point neither loses nor duplicates rows. Only affected partitions are rewritten.
    Pass `keys` if a row's mark depends only on rows with the same key. Rows with unaffected keys
    can then be copied directly between files, without being marked again or shuffled.
    """
    source = warehouse.table(spec)
    target = warehouse.table(companion_table_spec(spec, layer))
    marked_rows = mark_rows(source.read()).select(*target.read().columns)
    rows_to_move = checkpoint(marked_rows.filter("reason IS NOT NULL"))
    if affected_partitions := source.partitions_of(rows_to_move):
        target.discover_partitions()
        target.append(
            rows_to_move.exceptAll(target.read(target.partitions_of(rows_to_move)))
        )
        if keys:
            unaffected, candidates = KeyBloomFilter(rows_to_move.select(*keys)).sift(
                source.read_to_rewrite(affected_partitions)
            )
        else:
            unaffected = None
            candidates = source.read(affected_partitions)
        retained_rows = mark_rows(candidates).filter("reason IS NULL")
        source.replace_partitions(
            retained_rows, also=affected_partitions, settled=unaffected
        )
