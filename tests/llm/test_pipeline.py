"""Tests for each stage of the corpus pipeline."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from quotemill.llm.corpus import Corpus
from quotemill.llm.duckdb_sql import JACCARD_GROUPS
from tests.comparing import duckdb_rows
from tests.llm.texts import with_clashing_columns
from tests.rows import bag, make_df


@pytest.fixture(scope="module")
def stage_folders(spark, corpus_dir) -> dict[str, Path]:
    packed_df = corpus_pipeline.run(spark, corpus_dir)
    output_dir = Path(urlparse(packed_df.inputFiles()[0]).path).parents[1]
    return {name: output_dir / name for name, _ in corpus_pipeline.STAGES}


@pytest.fixture(scope="module")
def ids(spark, stage_folders) -> dict[str, Counter]:
    tables = {
        name: spark.read.parquet(str(path)) for name, path in stage_folders.items()
    }
    tables["packing"] = tables["packing"].filter("piece = 0")
    return {
        n: Counter(r.doc_id for r in df.select("doc_id").collect())
        for n, df in tables.items()
    }


def test_stages_before_packing_do_not_modify_documents(
    spark, corpus_dir, stage_folders
):
    documents = set(Corpus(spark, corpus_dir).documents.collect())
    for folder in list(stage_folders.values())[:-1]:
        assert set(spark.read.parquet(str(folder)).collect()) < documents


def test_filters_keep_clean_documents_and_drop_low_quality_or_toxic_ones(
    spark, corpus_dir, ids
):
    labels = spark.read.parquet(f"{corpus_dir}/labels.parquet").collect()

    def pass_rate(stage: str, quality: int, toxic: int) -> float:
        matching_ids = [
            row.doc_id for row in labels if (row.quality, row.toxic) == (quality, toxic)
        ]
        return sum(ids[stage][doc_id] for doc_id in matching_ids) / len(matching_ids)

    assert (
        ids["toxicity"] < ids["quality"]
        and pass_rate("toxicity", quality=1, toxic=0) > 0.97
    )
    assert pass_rate("quality", quality=0, toxic=0) < 0.1
    assert pass_rate("toxicity", quality=1, toxic=1) < 0.2


def test_deduplication_keeps_only_first_document_per_group(
    stage_folders, ids, tmp_path
):
    (tmp_path / "documents.parquet").symlink_to(stage_folders["toxicity"])
    expected_ids = {
        component for _, _, component in duckdb_rows(JACCARD_GROUPS, str(tmp_path))
    }
    assert ids["near_duplicates"] == Counter(expected_ids) < ids["toxicity"]


def test_packing_includes_every_copy_from_mixing(ids):
    assert ids["mixing"].keys() <= ids["near_duplicates"].keys()
    assert set(ids["mixing"].values()) == {1, 2} and ids["packing"] == ids["mixing"]


def test_every_stage_handles_edge_case_rows(spark, corpus_dir):
    labels = spark.read.parquet(f"{corpus_dir}/labels.parquet").filter(
        "quality = 1 AND toxic = 0"
    )
    labelled_df = Corpus(spark, corpus_dir).documents.join(labels, "doc_id")
    clean = labelled_df.orderBy("doc_id").first().text
    rows = [
        (1, None, None),
        (2, "", "a"),
        *[(3, clean, "a")] * 2,
        (None, f"{clean}\n" * 200, None),
    ]
    df = with_clashing_columns(make_df("doc_id long, text string, source string", rows))
    results = {
        name: stage(spark, df, corpus_dir) for name, stage in corpus_pipeline.STAGES
    }
    packed_df = results.pop("packing")
    assert all(result.dtypes == df.dtypes for result in results.values())

    assert bag(results["quality"].filter("text != ''")) == bag(df.filter("text != ''"))
    assert bag(results["toxicity"]) == bag(df)
    assert bag(results["near_duplicates"], "doc_id") == {(1,): 1, (2,): 1, (3,): 1}
    assert bag(results["mixing"], "doc_id") == {(3,): 4, (None,): 1}
    assert bag(packed_df.filter("piece = 0"), "doc_id") == bag(df, "doc_id")


def test_empty_corpus_passes_through_all_stages(spark, corpus_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        spark.read.parquet(f"{corpus_dir}/{name}").limit(0).write.parquet(
            str(tmp_path / name)
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
