"""Tests for source targets against hand-computed values, and for pivotal rounding guarantees."""

import random
import re
from collections import Counter, defaultdict

import pytest

from quotemill.llm.mixing import apply_mix, plan_mix, source_targets
from quotemill.llm.queries import plan_production_mix, source_mix
from tests.llm.texts import with_clashing_columns
from tests.rows import bag, make_df

COLUMNS = "doc_id long, source string, text string"


def assert_near_targets(plan) -> None:
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    for rows in by_source.values():
        sampled_size = sum(row.copies * row.size for row in rows)
        assert (
            abs(sampled_size - rows[0].target)
            <= max(row.size for row in rows) / 2 + 1e-6
        )
        assert all(abs(r.copies - r.target / r.source_size) < 1 for r in rows if r.size)


def test_excess_is_redistributed_until_no_source_exceeds_its_cap():
    # In code point order, B, a, b, é and null get weights 3, 1, 2, 3 and 1 for a 1,500-word budget.
    # B and é hit their caps immediately, b only after redistribution, leaving 450 each for a and null.
    sizes = {"a": 400, "B": 0, "b": 250, "é": 50, None: 300}
    df = make_df(
        COLUMNS, [(i, name, "w\t" * n) for i, (name, n) in enumerate(sizes.items())]
    )
    targets = {row.source: row.target for row in plan_production_mix(df).collect()}
    assert targets == pytest.approx({"a": 450, "B": 0, "b": 500, "é": 100, None: 450})


@pytest.mark.usefixtures("many_tasks", "no_broadcast")
def test_deep_tree_preserves_totals_and_probabilities_regardless_of_partitioning():
    rng = random.Random(1)
    rows = [
        (i, "hot" if i % 4 else f"s{i % 5}", rng.choice([3, 200])) for i in range(4000)
    ]
    sizes = make_df("doc_id long, source string, size long", rows)
    weights = make_df(
        "source string, weight double", [("hot", 10.0), ("s0", 2.0), ("s1", 0.0)]
    )
    targets = source_targets(sizes, weights, total_share=0.3, max_repeats=2)
    plan = plan_mix(sizes, targets, seed=7, fan_in=8).collect()

    assert_near_targets(plan)
    assert not any(row.copies for row in plan if row.source not in ("hot", "s0"))
    for size in (3, 200):
        group = [row for row in plan if (row.source, row.size) == ("hot", size)]
        probability = group[0].target / group[0].source_size
        assert sum(row.copies for row in group) / len(group) == pytest.approx(
            probability, abs=0.04
        )
    assert sorted(plan_mix(sizes.repartition(5), targets, 7, 8).collect()) == sorted(
        plan
    )


def test_mixing_handles_edge_case_rows_and_preserves_columns():
    rows = [
        (1, "a", None),
        (2, "a", ""),
        (None, None, "x y z"),
        (3, "b", "w " * 300_000),
    ]
    df = with_clashing_columns(
        make_df(COLUMNS, [*rows, (4, "c", "p q"), (4, "c", "p q")])
    )
    plan = plan_production_mix(df)
    assert bag(plan, "doc_id", "size", "copies") == Counter(
        [(1, 0, 0), (2, 0, 0), (None, 3, 2), (3, 300_000, 1), (4, 4, 2)]
    )
    mixed_df = apply_mix(df, plan)
    assert mixed_df.dtypes == df.dtypes
    assert bag(mixed_df, "doc_id", "copies") == {
        (None, "mine"): 2,
        (3, "mine"): 1,
        (4, "mine"): 4,
    }


def test_mixing_runs_no_python_on_executors(monkeypatch, capsys):
    df = make_df(COLUMNS, [(i, "a", "w " * i) for i in range(9)])
    checkpoint = type(df).checkpoint
    monkeypatch.setattr(
        type(df), "checkpoint", lambda self: self.explain() or checkpoint(self)
    )
    apply_mix(df, plan_production_mix(df)).explain()
    plans = capsys.readouterr().out
    assert "collect_list" in plans and not re.search(
        "Python|Pandas|Arrow|Cartesian", plans
    )


def test_empty_input_returns_empty_mix():
    empty_df = make_df(COLUMNS, [])
    assert apply_mix(empty_df, plan_production_mix(empty_df)).collect() == []


def test_source_mix_targets_150_percent_of_corpus_word_count(spark, corpus_dir):
    plan = source_mix(spark, corpus_dir).collect()
    assert_near_targets(plan)
    targets = {row.source: row.target for row in plan}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in plan))
    assert all(row.taken == row.copies * row.size <= 2 * row.size for row in plan)
