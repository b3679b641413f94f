"""Tests for the corpus pipeline, stage by stage and end to end."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

import corpus_pipeline
from tapefit.functions.literals import create_local_dataframe
from tapefit.llm import queries
from tapefit.llm.jaccard_join import cluster_by_jaccard
from tapefit.session import materialise
from tests.llm.support import with_conflicting_columns, write_data_folder


@pytest.fixture(scope="module")
def corpus(spark, sample_data):
    return queries.read_table(spark, sample_data, "documents")


def test_each_stage_drops_expected_rows_and_keeps_clean_documents(
    spark, sample_data, corpus
):
    labels_df = queries.read_table(spark, sample_data, "labels")
    clean_df = corpus.join(labels_df.filter("quality = 1"), "doc_id", "left_semi")
    english_texts = [
        row.text for row in clean_df.filter("lang = 'en'").orderBy("doc_id").take(120)
    ]
    new_text = " ".join(reversed(max(english_texts, key=len).split()))
    long_text = " ".join(reversed(" ".join(english_texts).split()))
    # The low-quality text is synthetic test data.
    extra_docs = {
        5001: None,
        5002: "",
        5003: "12 34 !!",
        5004: new_text.upper().replace(" ", "!! "),
        5005: new_text,
        5006: new_text + " and a new ending",
        5007: long_text,
    }
    extra_df = create_local_dataframe(
        spark, [*extra_docs.items(), (5005, new_text)], "doc_id bigint, text string"
    )
    docs_df = with_conflicting_columns(
        corpus.unionByName(extra_df, allowMissingColumns=True), "score", "lang_pred"
    )

    columns, ids_by_stage = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES[:3]:
        if stage is corpus_pipeline.keep_one_of_each_class:
            assert (
                clean_df.join(docs_df, "doc_id", "left_semi").count()
                >= 0.985 * clean_df.count()
            )
            n_clusters = (
                cluster_by_jaccard(docs_df).select("component_id").distinct().count()
            )
        docs_df = materialise(stage(spark, docs_df, sample_data))
        assert (
            docs_df.columns == columns and docs_df.filter("score != 'mine'").isEmpty()
        )
        ids_by_stage.append(
            sorted(row.doc_id for row in docs_df.filter("doc_id > 5000").collect())
        )
    assert ids_by_stage == [
        [5004, 5005, 5005, 5006, 5007],
        [5005, 5005, 5006, 5007],
        [5005, 5007],
    ]
    assert docs_df.count() == n_clusters
    assert docs_df.join(labels_df.filter("quality = 0"), "doc_id").count() <= 2

    packed_df = corpus_pipeline.STAGES[3][1](spark, docs_df, sample_data)
    assert packed_df.filter("piece = 0").count() == n_clusters
    assert packed_df.agg(F.max(col("offset") + col("length"))).first()[0] == 2048


def test_pipeline_handles_empty_corpus(spark, sample_data, corpus, tmp_path):
    labels_df = queries.read_table(spark, sample_data, "labels")
    folder = write_data_folder(
        tmp_path, documents=corpus.limit(0), labels=labels_df.limit(0)
    )
    result_df = corpus_pipeline.run(spark, folder)
    assert result_df.collect() == [] and {"doc_id", "sequence_id", "offset"} < set(
        result_df.columns
    )
