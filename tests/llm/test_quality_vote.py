import zlib

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table
from tests.support import assert_same_rows, collect_rows
from wardflow.llm.jobs import quality_scores, read_table
from wardflow.llm.quality_vote import (
    VOTE_SHARPNESS,
    fit_knn_quality_model,
    compute_term_weights,
)

LABEL_SCHEMA = "doc_id long, label int"


@pytest.mark.parametrize(
    ("data", "count"), [("sample_dir", 1000), ("large_sample_dir", 10_000)]
)
def test_held_out_accuracy(spark, request, data, count):
    data_dir = request.getfixturevalue(data)
    rows = (
        quality_scores(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id", "left")
        .collect()
    )
    assert len(rows) == count and all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == quality
                    for row in rows
                    if row.held_out and row.quality == quality
                ]
            )
            > 0.95
        )


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    read_table(spark, sample_dir, "documents").repartition(5).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flipped_quality = expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    labels_df = read_table(spark, sample_dir, "labels").withColumn(
        "quality", flipped_quality
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert_same_rows(
        quality_scores(spark, str(tmp_path)), quality_scores(spark, sample_dir)
    )


def test_knn_scores_match_brute_force(spark):
    texts = [
        generate_text(seed, 30).replace(" ", " | ", seed % 30) for seed in range(90)
    ] + [generate_text(0, 30)] * 10
    docs_df = table(spark, enumerate(texts))
    labels_df = table(spark, [(i, i % 2) for i in range(100)], LABEL_SCHEMA)
    model = fit_knn_quality_model(
        docs_df, labels_df, max_examples=70, dimensions=12, neighbours=3
    )
    assert model.examples.shape == (70, 12)
    for _, text, score in collect_rows(model.score(docs_df)):
        embedding = compute_term_weights([text.encode()])[0] @ model.projection
        similarities = np.array(
            [
                example @ embedding / np.linalg.norm(embedding)
                for example in model.examples
            ]
        )
        is_neighbour = similarities >= np.sort(similarities)[-3] - 1e-10
        assert score == pytest.approx(
            np.average(
                model.labels[is_neighbour],
                weights=similarities[is_neighbour] ** VOTE_SHARPNESS,
            ),
            abs=1e-8,
        )


def test_handles_edge_case_documents_and_labels(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, generate_text(1, 200_000)),
        (3, "one"),
        (None, "one"),
    ]
    docs_df = table(spark, rows).withColumns(
        dict.fromkeys(["label", "terms", "score"], lit("x"))
    )
    labels_df = table(
        spark,
        [(0, 0), (3, 1), (3, 1), (4, 1), (4, 0), (5, None), (6, 7), (None, 0), (99, 0)],
        LABEL_SCHEMA,
    )
    model = fit_knn_quality_model(docs_df, labels_df, neighbours=1)
    scores = collect_rows(model.score(docs_df).select("text", "score"))
    assert model.labels.tolist() == [1.0, 0.5] and len(scores) == len(rows)
    assert {score for text, score in scores if text == "one"} == {1.0}
    assert {score for text, score in scores if text in EDGE_CASE_TEXTS[:3]} == {0.75}


def test_handles_empty_labels_and_empty_input(spark):
    docs_df = table(spark, [(1, "text")])
    model = fit_knn_quality_model(docs_df, table(spark, [], LABEL_SCHEMA))
    assert (
        collect_rows(model.score(docs_df)) == [(1, "text", 0.5)]
        and model.score(table(spark, [])).count() == 0
    )
