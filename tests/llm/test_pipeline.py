import random

import corpus_pipeline
from hazecast.llm.frames import stored, apply_checkpointed_steps
from hazecast.sources import folders
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    generate_text,
)


def test_each_stage_takes_effect_and_preserves_columns(spark):
    rng = random.Random(0)
    clean_texts = [generate_text(rng, 200) for _ in range(29)] + [
        generate_text(rng, 5000)
    ]
    rows = [
        {"doc_id": i, "text": text, "source": "small" if i < 2 else "vast"}
        for i, text in enumerate(clean_texts)
    ]
    rows += [
        {"doc_id": 100 + i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        {"doc_id": 200, "text": clean_texts[3].replace(" ", "  ")},
        {"doc_id": 201, "text": make_near_duplicate(rng, clean_texts[4], 2) + " more"},
        {"text": clean_texts[5]},
        rows[6],
    ]
    docs_df = documents(spark, rows)
    input_columns, ids_by_stage = docs_df.columns, {}

    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = stored(stage(spark, docs_df, ""))
        per_doc_df = (
            docs_df.filter("piece = 0") if name == "sequence_packing" else docs_df
        )
        ids_by_stage[name] = sorted(
            -1 if row.doc_id is None else row.doc_id for row in per_doc_df.collect()
        )

    assert ids_by_stage["quality_rules"] == sorted([-1, 6, *range(30), 200, 201])
    assert ids_by_stage["exact_dedup"] == [*range(30), 201]
    assert ids_by_stage["jaccard_join"] == list(range(30))
    assert (
        ids_by_stage["source_mixing"][:6] == [0, 0, 0, 1, 1, 1]
        and len(ids_by_stage["source_mixing"]) == 30
    )
    assert ids_by_stage["sequence_packing"] == ids_by_stage["source_mixing"]


def test_deletes_intermediate_checkpoints_and_keeps_input_and_result(spark):
    input_files = []

    def double_ids(df):
        input_files.append(df.inputFiles()[0])
        return df.selectExpr("2 * id AS id")

    result_df = apply_checkpointed_steps(stored(spark.range(3)), [double_ids] * 3)

    assert sorted(row.id for row in result_df.collect()) == [0, 8, 16]
    assert [folders.exists(spark, path) for path in input_files] == [True, False, False]


def test_pipeline_handles_empty_table(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")

    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
