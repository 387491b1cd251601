"""End-to-end tests for the corpus pipeline, with a synthetic test case for each stage."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

import corpus_pipeline
from shelfscope import workspace
from shelfscope.llm.queries import read_table
from shelfscope.operators.reshape import create_local_dataframe
from shelfscope.workspace import materialize


def test_each_stage_removes_its_target_and_preserves_clean_documents(spark, shop):
    source_docs = read_table(spark, shop, "documents")
    high_quality_docs = source_docs.join(
        read_table(spark, shop, "labels").filter("quality = 1"), "doc_id"
    )
    # Reversing each line's words gives text that looks high quality but shares no passage with the corpus.
    reversed_texts = [
        "\n".join(
            " ".join(line.rstrip(".").split()[::-1]) + "."
            for line in row.text.splitlines()
        )
        for row in high_quality_docs.filter("n_chars BETWEEN 2000 AND 4000")
        .orderBy("doc_id")
        .take(5)
    ]
    clean_text, duplicate_text, near_duplicate_text, source_text, target_text = (
        reversed_texts
    )
    passage = source_text[500:1100]
    synthetic_texts = {
        -1: clean_text,
        -2: "BUY!! NOW!! " * 200,
        -3: duplicate_text,
        -4: duplicate_text,
        -5: near_duplicate_text + " More.",
        -6: near_duplicate_text,
        -7: source_text,
        -8: target_text[:900] + passage + target_text[900:],
        -9: None,
    }
    synthetic_docs = create_local_dataframe(
        spark, synthetic_texts.items(), "doc_id long, text string"
    )
    docs = source_docs.unionByName(synthetic_docs, allowMissingColumns=True).withColumn(
        "row", lit(1)
    )
    input_columns, stage_outputs = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, shop))
        assert docs.columns == input_columns
        stage_outputs.append(
            dict(
                docs.filter("doc_id BETWEEN -8 AND -1")
                .select("doc_id", "text")
                .collect()
            )
        )

    assert [set(range(-8, 0)) - set(texts) for texts in stage_outputs[:3]] == [
        {-2},
        {-2, -4},
        {-2, -4, -5},
    ]
    assert [stage_outputs[3][doc_id] for doc_id in (-1, -3, -6)] == [
        clean_text,
        duplicate_text,
        near_duplicate_text,
    ]
    assert len(stage_outputs[3][-7]) == pytest.approx(
        len(source_text) - len(passage), abs=5
    )
    assert len(stage_outputs[3][-8]) == pytest.approx(len(target_text), abs=5)
    assert docs.filter(col("n_chars") != F.length("text")).isEmpty()
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, shop)
    assert packed_df.filter("piece = 0").count() == docs.count()


def test_removes_repeated_passages_over_fifty_words_regardless_of_byte_length(
    spark, shop
):
    over_limit = " ".join(map(str, range(51)))
    at_limit = " ".join(map(str, range(100, 150)))
    texts = [f"({over_limit})", f"[{over_limit}]", f"({at_limit})", f"[{at_limit}]"]
    docs = create_local_dataframe(
        spark, list(enumerate(texts)), "doc_id long, text string"
    )
    result = corpus_pipeline.remove_repeated_passages(spark, docs, shop).orderBy(
        "doc_id"
    )
    assert [row.text for row in result.collect()] == ["()", "[]", *texts[2:]]


def test_run_leaves_only_final_output_in_shared_folder(
    spark, shop, tmp_path, monkeypatch
):
    monkeypatch.setattr(workspace, "shared_folder", lambda spark: str(tmp_path))
    pieces_df = corpus_pipeline.run(spark, shop)
    assert len(list(tmp_path.glob("*/*"))) == 1
    sequence_lengths = [
        length for _, length in pieces_df.groupBy("sequence_id").sum("length").collect()
    ]
    assert max(sequence_lengths) == 2048 and sum(sequence_lengths) > 0.98 * 2048 * len(
        sequence_lengths
    )


def test_handles_empty_tables(spark, shop, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, shop, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
