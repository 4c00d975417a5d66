import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tidemill.llm import queries
from tidemill.llm.identity_terms import IdentitySwapper
from tidemill.llm.toxicity import ToxicityClassifier

LABELS_SCHEMA = "doc_id bigint, label int"

# The identity groups, insults and sentences are synthetic. "elves" appears only in toxic rows.
IDENTITY_GROUPS = ["elves gnomes trolls giants"]
INSULTS = [
    "snarflike",
    "snarfish",
    "blorgy",
    "blorgish",
    *(f"{generate_text(seed, 1)[:-1]}zz" for seed in range(4)),
]
TOXIC_ROWS = [
    (n, f"{generate_text(n, 10)} The elves are {INSULTS[n % 8] if n % 5 else n}.")
    for n in range(80)
]
NON_TOXIC_ROWS = [
    (n, f"{generate_text(n, 10)} The {'gnomes' if n % 2 else 'rivers'} are {n}.")
    for n in range(80, 300)
]


def fit(spark, **options):
    labels = [
        *((n, int(n < 80)) for n in range(300)),
        (1, 1),
        (900, 0),
        (901, None),
        (None, 1),
    ]
    docs_df = documents(spark, TOXIC_ROWS + NON_TOXIC_ROWS + EDGE_CASE_ROWS)
    return ToxicityClassifier.fit(
        docs_df,
        spark.createDataFrame(labels, LABELS_SCHEMA),
        identities=IDENTITY_GROUPS,
        **options,
    )


@pytest.fixture(scope="module")
def classifier(spark):
    return fit(spark)


def test_identity_swaps_stay_within_category_and_preserve_other_words():
    swapper = IdentitySwapper([*IDENTITY_GROUPS, "tall short"])
    assert swapper.variants("tall elves, themselves", 9) == [
        f"short {group}, themselves" for group in ("giants", "gnomes", "trolls")
    ]
    assert swapper.variants("nobody here", 9) == []


def test_fairness_penalty_prevents_flagging_neutral_identity_mentions(
    spark, classifier
):
    sentences = [
        "The elves are bakers.",
        "The trolls are bakers.",
        "The trolls are snarfy.",
    ]
    biased_scores = fit(spark, fairness=0.0).predict(sentences)
    debiased_scores = classifier.predict(sentences)
    assert biased_scores[0] > 0.7 > biased_scores[1]
    assert (
        debiased_scores[0] < 0.3
        and abs(debiased_scores[0] - debiased_scores[1]) < 0.05
        and debiased_scores[2] > 0.7
    )


def test_scores_untruncated_texts_and_edge_cases(spark, classifier):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "fine " * 100_000),
        (2, "fine " * 100_000 + "SNARFISH"),
    ]
    scores = (
        documents(spark, rows)
        .select("doc_id", classifier.score(F.col("text")))
        .collect()
    )
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    score_by_id = dict(scores)
    assert (
        score_by_id[900] == score_by_id[901] == score_by_id[1] < 0.3
        and score_by_id[2] > 0.7
    )


def test_benign_words_in_duplicated_toxic_text_are_not_learned_as_toxic(spark):
    benign_text = generate_text(1, 300, "be du fa go hi")
    near_duplicate_rows = [
        (1000 + n, f"{benign_text} snarfish {n % 50}") for n in range(150)
    ]
    labels = [
        (doc_id, int(not 80 <= doc_id < 300))
        for doc_id, _ in TOXIC_ROWS + NON_TOXIC_ROWS + near_duplicate_rows
    ]
    docs_df = documents(spark, TOXIC_ROWS + NON_TOXIC_ROWS + near_duplicate_rows)
    model = ToxicityClassifier.fit(
        docs_df,
        spark.createDataFrame(labels, LABELS_SCHEMA),
        max_cues=100,
        identities=IDENTITY_GROUPS,
    )
    benign_score, toxic_score = model.predict([benign_text, "The rivers are blorgy."])
    assert benign_score < 0.3 and toxic_score > 0.7


def test_empty_training_set_gives_neutral_score(spark):
    empty_df = documents(spark, [])
    untrained = ToxicityClassifier.fit(
        empty_df, spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert empty_df.select(untrained.score(F.col("text"))).collect() == []
    assert untrained.predict(["", "text"]).tolist() == [0.5, 0.5]


def test_held_out_predictions_match_labels(spark, stored_tables):
    data_dir = str(stored_tables / "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).join(
        queries.read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    held_out_pdf = scored_df.where("held_out").toPandas()
    flag_rates = held_out_pdf.groupby("toxic").predicted.mean()
    assert flag_rates[1] > 0.85 and flag_rates[0] < 0.01
    # Corrupted texts inherit the label of their source text, even if the corruption removed every insult.
    assert held_out_pdf.query("toxic == 1 and quality == 1").predicted.mean() > 0.9
