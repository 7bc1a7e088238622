"""Tests that the factorization machine matches its definition and generalizes to unseen documents."""

import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    collect_by_id,
    documents,
    generate_text,
    collect_row_counts,
    stored,
    table,
    add_passthrough_columns,
)
from wattline.llm import quality_classifier, queries
from wattline.llm.factorization import FactorizationMachine, fit_factorization_machine
from wattline.llm.quality_classifier import (
    ClassifierSettings,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from wattline.llm.sampling import bounded_sample

LABELS_SCHEMA = "doc_id bigint, label int"


def test_held_out_documents_are_classified_accurately(sample):
    result = collect_by_id(sample.result(queries.quality_scores))
    assert len(result) == stored(sample.path, "documents").num_rows
    for doc_id, row in result.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    labels = stored(sample.path, "labels").to_pylist()
    for quality in (0, 1):
        class_rows = [
            result[label["doc_id"]] for label in labels if label["quality"] == quality
        ]
        assert (
            np.mean(
                [row["predicted"] == quality for row in class_rows if row["held_out"]]
            )
            >= 0.9
        )


def test_scores_are_independent_of_held_out_labels_language_source_and_partitioning(
    spark, sample
):
    corpus, labels = (
        queries.read_table(spark, sample.path, name) for name in ("documents", "labels")
    )
    flipped_quality = expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    masked_df = corpus.withColumns(
        {"lang": lit("xx"), "source": lit(None)}
    ).repartition(5)
    model = queries.train_quality_model(
        masked_df, labels.withColumn("quality", flipped_quality)
    )
    expected = {
        r["doc_id"]: r["score"]
        for r in sample.result(queries.quality_scores).to_pylist()
    }
    assert (
        dict(score_quality(masked_df, model).select("doc_id", "score").collect())
        == expected
    )


def test_sum_of_squares_identity_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(0.5, rng.normal(size=50), rng.normal(size=(50, 4)))
    row = rng.choice(50, 20, replace=False), rng.normal(size=20)
    pairs = combinations(zip(*row), 2)
    interactions = sum(
        model.factors[i] @ model.factors[j] * x * y for (i, x), (j, y) in pairs
    )
    linear = model.weights[row[0]] @ row[1]
    assert model.margin(row) == pytest.approx(0.5 + linear + interactions)


def test_query_scores_match_pairwise_reference(spark, sample):
    corpus, labels = (
        queries.read_table(spark, sample.path, name) for name in ("documents", "labels")
    )
    model = queries.train_quality_model(corpus, labels)
    result = collect_by_id(sample.result(queries.quality_scores))
    for doc_id, row in collect_by_id(stored(sample.path, "documents")).items():
        text = row["text"] or ""
        length_bucket = b"%d" % (len(text).bit_length() - 1) if text else None
        document = {"text": text.encode(), "metadata": [length_bucket]}
        statistics, *hashed_features = quality_classifier._extract_features(
            document, model.settings.n_buckets
        )
        indices, x = quality_classifier._build_sparse_row(
            (statistics - model.center) / model.spread, *hashed_features
        )
        factors = model.machine.factors[indices].astype(float)
        interactions = x @ np.triu(factors @ factors.T, 1) @ x
        margin = model.machine.bias + model.machine.weights[indices] @ x + interactions
        assert result[doc_id]["score"] == pytest.approx(
            1 / (1 + np.exp(-margin)), abs=1e-4
        )


def test_factorization_machine_learns_xor():
    rows = [
        (np.array([word, tag]), np.ones(2, np.float32))
        for word in (0, 1)
        for tag in (2, 3)
    ]
    model = fit_factorization_machine(
        rows, np.array([0, 1, 1, 0]), n_features=4, rank=2, min_steps=2000
    )
    assert [model.probability(row) for row in rows] == pytest.approx(
        [0, 1, 1, 0], abs=0.1
    )


def test_metadata_features_separate_identical_texts(spark):
    rows = [(i, "same words", "wiki" if i % 2 else None) for i in range(20)]
    corpus = table(spark, rows, "doc_id bigint, text string, kind string")
    labels = table(spark, [(i, i % 2) for i in range(20)], LABELS_SCHEMA)
    model = fit_quality_model(
        corpus, labels, ClassifierSettings(metadata=["kind"], min_steps=2000)
    )
    assert collect_row_counts(drop_low_quality(corpus, model, 0.5), "kind") == {
        ("wiki",): 10
    }


def test_handles_edge_case_rows_invalid_labels_and_column_collisions(spark):
    good_text = generate_text(100, 100)
    bad_text = generate_text(101, 100).replace(" ", "$$$ ")
    rows = [
        (i, generate_text(i, 100).replace(" ", " " if i % 2 else "$$$ "))
        for i in range(60)
    ]
    labels = [
        *((i, i % 2) for i in range(60)),
        (0, 1),
        (1, None),
        (None, 1),
        (3, 7),
        (999, 0),
    ]
    edge_case_rows = [
        (None, text)
        for text in [
            *EDGE_CASE_TEXTS,
            generate_text(7, 200_000),
            good_text,
            good_text,
            bad_text,
        ]
    ]
    input_df = add_passthrough_columns(
        documents(spark, rows + rows[:5] + edge_case_rows), "score", "label", "inputs"
    )
    settings = ClassifierSettings(min_steps=2000)
    model = fit_quality_model(input_df, table(spark, labels, LABELS_SCHEMA), settings)

    scored_rows = score_quality(input_df, model).collect()
    scores = {row.text: row.score for row in scored_rows}
    assert len(scored_rows) == 65 + len(edge_case_rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert (
        scores[None] == scores[""]
        and scores[bad_text] < 0.1
        and scores[good_text] > 0.9
    )
    filtered_df = drop_low_quality(input_df, model, 0.5)
    assert (
        collect_row_counts(filtered_df, "text")[good_text,],
        collect_row_counts(filtered_df, "text")[bad_text,],
    ) == (2, 0)
    assert_columns_preserved(filtered_df, input_df, "score", "label", "inputs")


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_scores_fall_back_to_base_rate_when_a_class_is_missing(spark, labels, score):
    corpus = documents(spark, [(1, "a"), (2, None)])
    model = fit_quality_model(corpus, table(spark, labels, LABELS_SCHEMA))
    scores = [row.score for row in score_quality(corpus, model).collect()]
    assert scores == pytest.approx([score, score])
    assert score_quality(corpus.limit(0), model).isEmpty()


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition_sample, multi_partition_sample = (
        bounded_sample(spark.range(0, 9000, 1, n), col("id"), 500) for n in (1, 13)
    )
    assert len(
        collect_row_counts(single_partition_sample)
    ) == 500 and collect_row_counts(single_partition_sample) == collect_row_counts(
        multi_partition_sample
    )
    assert bounded_sample(spark.range(20), col("id"), 500).count() == 20


def test_training_uses_every_example_regardless_of_min_steps():
    rows = [
        (np.array([feature_index]), np.ones(1, np.float32))
        for feature_index in range(300)
    ]
    labels = np.arange(300) % 2
    model = fit_factorization_machine(
        rows, labels, n_features=300, rank=2, min_steps=10
    )
    np.testing.assert_array_equal(np.sign(model.weights), 2 * labels - 1)
