"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.rows import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "  Two  spaces\tand\n\n lines \n",
    "it's 12,345.6 o'clock!!",
    "naïve café — 日本語のテキスト 🙂🙂 а\N{COMBINING ACUTE ACCENT}б",
    "no\xa0break \N{EM SPACE} wide\N{IDEOGRAPHIC SPACE} \N{IDEOGRAPHIC SPACE}end\x85 \x1c x",
    # Two code points that are letters only in recent versions of Unicode.
    f"nul\x00byte {chr(0x558)}1 {chr(0xA7CE)}!",
    "a\n <|endoftext|>  b<|endoftext|><|endoftext|",
]

# Names that the operators use for their intermediate columns.
CLASHING_NAMES = (
    "block bucket component copies copy digest document key label length node offset pool row scan"
    " shard size toxicity votes weight"
).split()


def prose(n_words: int, seed: int) -> str:
    """Generate pronounceable random text in which word 5-grams almost never repeat."""
    rng = random.Random(seed)
    syllables = [c + v for c in "bdklmnrst" for v in "aeiou"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def documents(texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of the texts with sequential document ids starting at 0."""
    return make_df("doc_id long, text string", enumerate(texts))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a constant column for each missing name in CLASHING_NAMES, and one with a dotted name."""
    names = [name for name in (*CLASHING_NAMES, "odd.name") if name not in df.columns]
    return df.select("*", *(lit("mine").alias(name) for name in names))


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using naive set merging."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
