"""Fault injection for table writes."""

from contextlib import AbstractContextManager
from unittest.mock import patch

from quotemill.warehouse.layout import TableSpec
from quotemill.warehouse.table import Table


class Crash(Exception):
    """A simulated application crash."""


def crash_during_append(spec: TableSpec, predicate: str) -> AbstractContextManager:
    """Patch appends to the table to write only the rows matching `predicate`, then crash."""
    original_append = Table.append

    def append_and_crash(table, df):
        if table.spec != spec:
            return original_append(table, df)
        original_append(table, df.filter(predicate))
        raise Crash

    return patch.object(Table, "append", append_and_crash)


def crash_after_merge(spec: TableSpec) -> AbstractContextManager:
    """Patch merges into the table to commit, then crash before the caller can record success."""

    def wrap_merge(original_merge):
        def merge_and_crash(table, *args):
            original_merge(table, *args)
            if table.spec == spec:
                raise Crash

        return merge_and_crash

    patched_methods = {
        name: wrap_merge(getattr(Table, name)) for name in ("merge", "merge_keys")
    }
    return patch.multiple(Table, **patched_methods)
