"""Mixes sources to target weights by pivotal dependent rounding, using only Spark built-ins.

A source sampled at a rate of 1.3 contributes every document once, and a second copy of each with
probability 0.3. Independent sampling would miss the target widely when sizes vary. The pivotal
method (Deville and Tillé, 1998) transfers expected words between two undecided documents until one
is decided, preserving both inclusion probabilities and their total. It runs as a tree reduction:
each small group passes one undecided document to the next round, until one per source remains.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from quotemill.operators.joins import lookup_join
from quotemill.operators.ordering import with_running_totals
from quotemill.session import checkpoint

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def _source_join_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(col("source").alias("source")).alias("pool")


def document_sizes(documents: DataFrame) -> DataFrame:
    """Checkpoint each document's doc_id, source and `size` in words, so texts are scanned once.

    Null and empty texts have size 0. Rows with the same doc_id and source, including nulls, count
    as one document and their sizes are summed. Other columns are ignored.
    """
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
    return checkpoint(
        documents.groupBy("doc_id", "source").agg(F.sum(word_count).alias("size"))
    )


def cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each source a `weight` round-robin from `cycle`, in code point order with null last."""
    sources = sizes.select(
        "source", isnull("source").alias("unnamed"), lit(0).alias("all")
    )
    ranked = with_running_totals(sources.distinct(), ["all"], ["unnamed", "source"])
    cycle_index = ((col("position") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", lit([float(w) for w in cycle])[cycle_index].alias("weight")
    )


def source_targets(
    sizes: DataFrame, weights: DataFrame, total_share: float, max_repeats: float
) -> DataFrame:
    """Compute each source's `source_size`, `n_documents` and `target` word count.

    A budget of `total_share` times the total word count is allocated by weight. Each source is
    capped at `max_repeats` times its size, and the excess is redistributed until none exceeds its
    cap. A source without a positive weight gets 0, and duplicate rows in `weights` are summed.
    """
    valid_weights = (
        weights.filter("weight > 0")
        .groupBy(_source_join_key())
        .agg(F.sum("weight").alias("weight"))
    )
    sources = checkpoint(
        sizes.groupBy(_source_join_key())
        .agg(F.sum("size").alias("source_size"), count("*").alias("n_documents"))
        .join(valid_weights, "pool", "left")
        .withColumn("weight", coalesce(col("weight").cast("double"), lit(0.0)))
    )
    cap = col("source_size") * float(max_repeats)
    weight = col("weight")
    words_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * words_per_weight
        stats = sources.agg(
            count_if(is_capped).alias("n_full"),
            F.sum(when(~is_capped, weight)).alias("open_weight"),
            F.sum(col("source_size") * total_share - when(is_capped, cap).otherwise(0)),
        ).first()
        if stats.n_full <= n_capped or not stats.open_weight:
            break
        words_per_weight = stats[2] / stats.open_weight
        n_capped = stats.n_full
    target = least(cap, weight * words_per_weight).alias("target")
    return sources.select("pool.source", "source_size", "n_documents", target)


def _uniform(*columns: Column) -> Column:
    """Hash the columns to a uniform value in [0, 1), so task retries and reruns are deterministic."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def _pivotal_step(state: Column, candidate: Column, random_value: Column) -> Column:
    """Redistribute `mass` (expected extra words) between the undecided `holder` and a candidate.

    A randomly selected winner takes the combined mass, up to its size. If it reaches its size, it
    is added to `chosen` and the loser stays undecided with the rest. Otherwise the loser is dropped.
    """
    holder = state["holder"]
    mass = holder["mass"] + candidate["mass"]
    max_mass = least(holder["size"], mass)
    min_mass = greatest(mass - candidate["size"], lit(0.0))
    holder_wins = random_value * (max_mass - min_mass) < holder["mass"] - min_mass

    def next_state(winner: Column, loser: Column) -> Column:
        chosen_state = struct(
            loser.withField("mass", mass - winner["size"]).alias("holder"),
            concat(state["chosen"], array(winner["document"])).alias("chosen"),
        )
        undecided_state = state.withField("holder", winner.withField("mass", mass))
        return when(mass >= winner["size"], chosen_state).otherwise(undecided_state)

    return when(holder_wins, next_state(holder, candidate)).otherwise(
        next_state(candidate, holder)
    )


def _run_pivotal_round(entries: DataFrame, fan_in: int, seed: Column) -> DataFrame:
    """Hash each source's entries into groups of about `fan_in` and reduce each to one `holder`.

    Entries are processed by descending size, so the last undecided document tends to be short.
    """
    n_groups = ceil(col("n_entries") / fan_in)
    entry_hash = xxhash64("entry.document", seed)
    sorted_entries = sort_array(
        collect_list(struct(-col("entry.size"), entry_hash, "entry"))
    )
    grouped = entries.groupBy(
        "pool", n_groups.alias("n_entries"), pmod(entry_hash, n_groups).alias("group")
    ).agg(sorted_entries["entry"].alias("entries"))
    entry_type = entries.schema["entry"].dataType
    state_type = (
        f"struct<holder: {entry_type.simpleString()},"
        f" chosen: array<{entry_type['document'].dataType.simpleString()}>>"
    )
    final_state = aggregate(
        F.slice("entries", 2, size("entries")),
        struct(col("entries")[0], array()).cast(state_type),
        lambda state, entry: _pivotal_step(
            state, entry, _uniform(seed, entry["document"])
        ),
    )
    return checkpoint(grouped.select("pool", "n_entries", inline(array(final_state))))


def _pivotal_sample(entries: DataFrame, fan_in: int, seed: int) -> DataFrame:
    """Return the `document` key of every entry sampled for an extra copy."""
    max_entries = entries.agg(F.max("n_entries")).first()[0] or 1
    chosen = []
    while fan_in ** len(chosen) < max_entries:
        groups = _run_pivotal_round(
            entries, fan_in, xxhash64(lit(seed), lit(len(chosen)))
        )
        chosen.append(groups.select(explode("chosen").alias("document")))
        entries = groups.select("pool", "n_entries", col("holder").alias("entry"))
    rounded_up = entries.filter("2 * entry.mass >= entry.size").select("entry.document")
    return reduce(DataFrame.union, chosen, rounded_up)


def plan_mix(
    sizes: DataFrame, targets: DataFrame, seed: int = 0, fan_in: int = 128
) -> DataFrame:
    """Compute how many `copies` of each document to include in the mix.

    Takes the results of `document_sizes` and `source_targets`. Returns doc_id, source, size,
    source_size, target and copies, which is the source's sampling rate rounded down or up. The last
    undecided document of a source is rounded to nearest, so a source misses its target by at most
    half of one document. Documents without words get no copies, and empty input gives an empty plan.

    The plan depends on the `seed` and the ids, never on partitioning or row order. No task holds
    more than about `fan_in` documents of a source at once, regardless of the source's size.
    """
    if fan_in < 2:
        raise ValueError("a group must have room for a duel")
    document_key = struct("doc_id", "source").alias("document")
    keyed_sizes = sizes.select(_source_join_key(), document_key, "size")
    keyed_targets = targets.select(
        _source_join_key(), "source_size", "n_documents", "target"
    )
    rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(0.0)
    document_rates = checkpoint(
        lookup_join(
            keyed_sizes, keyed_targets, ["pool"], "inner", ["document"]
        ).withColumn("rate", rate)
    )
    mass = (col("rate") % 1 * col("size")).alias("mass")
    entries = document_rates.filter(mass > 0).select(
        "pool",
        col("n_documents").alias("n_entries"),
        struct("document", "size", mass).alias("entry"),
    )
    extra_copies = _pivotal_sample(entries, fan_in, seed).withColumn("extra", lit(1))
    copies = (floor("rate") + coalesce("extra", lit(0))).cast("int").alias("copies")
    return document_rates.join(extra_copies, "document", "left").select(
        "document.*", "size", "source_size", "target", copies
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of `documents` by its planned number of copies, keeping all columns."""
    rows = documents.select(
        struct("doc_id", "source").alias("key"), struct("*").alias("row")
    )
    copy_counts = plan.filter("copies > 0").select(
        struct("doc_id", "source").alias("key"), "copies"
    )
    copy_number = explode(sequence(lit(1), "copies"))
    replicated = rows.join(copy_counts, "key").withColumn("copy", copy_number)
    return replicated.select("row.*")
