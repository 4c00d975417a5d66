import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tidemill.llm import queries
from tidemill.llm.language_id import SEGMENT_BYTES, LanguageIdentifier, normalise

SYLLABLES = {
    "aa": "ka lo mi ne su ta vo ri an el",
    "bb": "ak ol im en us at ov ir na le",
    "cc": "ко ла ми не 漢 字",
}


def brute_force_phrase_count(text: bytes, sample: bytes) -> int:
    count = 0
    for segment in (
        text[start : start + SEGMENT_BYTES]
        for start in range(0, len(text), SEGMENT_BYTES)
    ):
        while segment:
            length = 1
            while length < len(segment) and segment[: length + 1] in sample:
                length += 1
            segment, count = segment[length:], count + 1
    return count


def identify(spark, identifier, rows):
    return (
        documents(spark, rows)
        .select("doc_id", identifier.identify(F.col("text")))
        .collect()
    )


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    st.text("abé ", min_size=1, max_size=80),
    st.lists(st.text("abécd .", max_size=40), min_size=1, max_size=4),
)
def test_phrase_counts_match_brute_force(sample, texts):
    texts = [*texts, texts[0] * 60]
    counts = LanguageIdentifier({"xx": sample.encode()}).phrase_counts(texts)[0]
    assert counts.tolist() == [
        brute_force_phrase_count(text, sample.encode()) for text in normalise(texts)
    ]


def test_normalise_keeps_only_words():
    assert normalise(["  Héllo, WORLD 42!", "", "1 + 2", "x"]) == [
        "héllo world ".encode(),
        b"",
        b"",
        b"x ",
    ]


def test_identifies_language_of_unseen_and_edge_case_texts(spark):
    rows = [
        (n, generate_text(n, 200 if n % 3 == 0 else 40, syllables))
        for n, syllables in enumerate(list(SYLLABLES.values()) * 10)
    ]
    lang = F.when(
        F.col("doc_id").between(0, 99),
        F.lit(list(SYLLABLES))[F.col("doc_id").cast("int") % 3],
    )
    labelled_df = documents(spark, rows + EDGE_CASE_ROWS).withColumn(
        "lang", lang.when(F.col("doc_id").isin(900, 903), "zz")
    )
    identifier = LanguageIdentifier.fit(labelled_df, passages_per_language=30)
    assert (
        list(identifier.samples) == list(SYLLABLES)
        and len(identifier.samples["aa"]) <= 30 * 257
    )
    with pytest.raises(ValueError, match="more than 2 languages"):
        LanguageIdentifier.fit(labelled_df, max_languages=2)

    unseen_rows = [
        (doc_id, generate_text(99, 25, syllables).upper())
        for doc_id, syllables in enumerate(SYLLABLES.values())
    ]
    mixed_language_row = (
        3,
        f"{generate_text(5, 2000)} {generate_text(6, 6000, SYLLABLES['bb'])}",
    )
    predictions = identify(
        spark, identifier, [*unseen_rows, mixed_language_row, *EDGE_CASE_ROWS]
    )
    assert len(predictions) == 4 + len(EDGE_CASE_ROWS) and all(
        0 <= prediction.score <= 1 for _, prediction in predictions
    )
    assert [dict(predictions)[doc_id].lang for doc_id in (0, 1, 2, 3, 910, None)] == [
        "aa",
        "bb",
        "cc",
        "bb",
        "aa",
        "aa",
    ]
    assert {tuple(dict(predictions)[doc_id]) for doc_id in (900, 901, 902, 903)} == {
        ("und", 0.0)
    }


def test_tie_resolves_to_first_language(spark):
    identifier = LanguageIdentifier({"aa": b"same ", "bb": b"same "})
    assert identify(spark, identifier, [(1, "same")]) == [(1, ("aa", 0.5))]


def test_empty_training_set_predicts_undetermined(spark):
    identifier = LanguageIdentifier.fit(
        documents(spark, []).withColumn("lang", F.lit("aa"))
    )
    assert identify(spark, identifier, []) == []
    assert identify(spark, identifier, [(1, "text")]) == [(1, ("und", 0.0))]


def test_held_out_accuracy_exceeds_threshold(spark, stored_tables):
    sf_dir = str(stored_tables / "sf0.01")
    predictions_df = queries.languages(spark, sf_dir).join(
        queries.read_corpus_table(spark, sf_dir, "documents"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang_pred = lang))")
        .first()[0]
        > 0.98
    )
