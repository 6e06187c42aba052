from collections import Counter

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import get_data_folder, collect_sorted_rows


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    folder = get_data_folder("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    edge_case_docs = documents(spark, EDGE_CASE_TEXTS * 2).selectExpr(
        "NULL", "text", "NULL", "NULL", "NULL"
    )
    docs = with_conflicting_columns(
        docs.union(edge_case_docs),
        "score",
        "predicted",
        "document",
        "fingerprint",
        "size",
        "length",
    )
    columns, id_counts = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        doc_level_df = docs.filter("piece = 0") if name == "packing" else docs
        id_counts[name] = Counter(
            doc_id for (doc_id,) in collect_sorted_rows(doc_level_df, "doc_id")
        )
        assert docs.columns == columns or name == "packing"

    def retention_rate(stage_name, condition):
        ids = collect_sorted_rows(
            spark.read.parquet(f"{folder}/labels.parquet").filter(condition), "doc_id"
        )
        return sum(doc_id in id_counts[stage_name] for (doc_id,) in ids) / len(ids)

    assert (
        retention_rate("toxicity", "toxic = 1") < 0.2
        and retention_rate("toxicity", "toxic = 0") > 0.97
    )
    assert (
        retention_rate("quality", "quality = 0") < 0.05
        and retention_rate("quality", "quality = 1 AND toxic = 0") > 0.95
    )
    before, after = (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/{stage_name}"), "text")
        for stage_name in ("quality", "near_duplicates")
    )
    assert 0.95 * len(set(before)) < len(after) == len(set(after)) < len(before)
    assert (
        set(id_counts["mixing"])
        < set(id_counts["near_duplicates"])
        < set(id_counts["quality"])
        < set(id_counts["toxicity"])
    )
    assert (
        max(id_counts["mixing"].values()) > 1
        and id_counts["packing"] == id_counts["mixing"]
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        spark.read.parquet(get_data_folder(f"sf0.001/{name}")).limit(0).write.parquet(
            str(tmp_path / name)
        )
    layout = corpus_pipeline.run(spark, str(tmp_path))
    assert layout.isEmpty() and {"doc_id", "sequence_id", "offset"} <= set(
        layout.columns
    )
