import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_unchanged,
    documents,
    generate_text,
)
from tidemill.llm import queries
from tidemill.llm.additive_model import AdditiveModel
from tidemill.llm.documents import labelled_sample
from tidemill.llm.quality import FEATURES, QualityClassifier, extract_features

LABELS_SCHEMA = "doc_id bigint, label int"


def generate_low_quality_text(seed):
    """Generate deliberately corrupted synthetic text."""
    return (
        generate_text(seed, 60).upper().replace(" ", "$$$ ")
        if seed % 2
        else f"{generate_text(seed, 2)} " * 30
    )


def test_features_match_hand_computed_values():
    text = "Aa aa aa 12$\nbb.\nbb."
    single_features = extract_features([text])[0]
    batched_features = extract_features(["", "aa aa", text, "bb."])[2]
    assert single_features.tolist() == batched_features.tolist()
    assert dict(zip(FEATURES, single_features, strict=True)) == pytest.approx(
        {
            "log_words": np.log(7),
            "word_length": 15 / 6,
            "line_words": 2,
            "letters": 10 / 15,
            "capitals": 1 / 10,
            "digits": 2 / 15,
            "punctuation": 2 / 15,
            "symbols": 1 / 15,
            "short_words": 5 / 6,
            "words_starting_with_letter": 5 / 6,
            "distinct_words": 4 / 6,
            "top_word": 2 / 6,
            "doubled_words": 2 / 6,
            "repeated_trigrams": 0,
            "repeated_lines": 1 / 3,
            "punctuated_lines": 2 / 3,
        }
    )


def test_pairwise_terms_learn_feature_interactions():
    features = np.random.default_rng(0).normal(size=(3000, 4))
    labels = ((features[:, 1] > 0.3) ^ (features[:, 3] > -0.3)).astype(int)
    models = [
        AdditiveModel.fit(features[:2000], labels[:2000], num_pairs, rounds=40)
        for num_pairs in (0, 1)
    ]
    main_effects_accuracy, pairwise_accuracy = (
        np.mean((model.predict(features[2000:]) > 0.5) == labels[2000:])
        for model in models
    )
    assert models[1].terms[-1].features == (1, 3)
    assert main_effects_accuracy < 0.8 and pairwise_accuracy > 0.9


def test_filters_low_quality_documents_and_scores_edge_cases(spark):
    rows = [
        *((n, generate_text(n, 20 + n)) for n in range(60)),
        *((n, generate_low_quality_text(n)) for n in range(60, 100)),
        *EDGE_CASE_ROWS,
    ]
    labels = [
        *((n, int(n < 60)) for n in range(100) if n % 5),
        (1, 1),
        (900, 0),
        (None, 1),
        (902, None),
        (5000, 1),
    ]
    docs_df = documents(spark, rows)
    classifier = QualityClassifier.fit(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    )

    filtered_df = classifier.keep_good(docs_df)
    assert {row.doc_id for row in filtered_df.collect()} & set(range(100)) == set(
        range(60)
    )
    assert_extra_columns_unchanged(filtered_df)
    scores = docs_df.select("text", classifier.score(F.col("text"))).collect()
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert (
        len(set(scores)) == len(dict(scores)) and dict(scores)[None] == dict(scores)[""]
    )
    assert (
        sum(classifier.explain(generate_low_quality_text(1)).values())
        < 0
        < sum(classifier.explain(generate_text(1, 50)).values())
    )


def test_labelled_sample_is_bounded_and_independent_of_row_order(spark):
    rows = [(n % 30, generate_text(n, 3)) for n in range(90)]
    labels_df = spark.range(1000).selectExpr("id AS doc_id", "id % 2 AS label")
    first, second = (
        set(labelled_sample(documents(spark, ordered_rows), labels_df, 10).collect())
        for ordered_rows in (rows, rows[::-1])
    )
    assert len(first) == 10 and first == second


def test_empty_training_set_gives_neutral_score(spark):
    empty_df = documents(spark, [])
    classifier = QualityClassifier.fit(
        empty_df, spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert classifier.keep_good(empty_df).count() == 0
    assert (
        documents(spark, [(1, "text")])
        .select(classifier.score(F.col("text")))
        .first()[0]
        == 0.5
    )


def test_held_out_predictions_match_labels(spark, stored_tables):
    data_dir = str(stored_tables / "sf0.1")
    scored_df = queries.quality_scores(spark, data_dir).join(
        queries.read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        scored_df.filter("held_out").groupBy("quality").avg("predicted").collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1
