import pytest

from tests.llm.texts import collect_by_id, make_documents_df, generate_text, table
from tierwise.llm.language_id import LanguageModel

# Syllables for three synthetic test languages.
SYLLABLES = {
    "aa": ("the", "ing", "er", "an", "st"),
    "bb": ("sch", "ung", "ei", "ß", "keit"),
    "cc": ("ли", "ко", "на"),
}
SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (seed, generate_text(seed, 80, SYLLABLES[lang]), lang)
        for seed, lang in enumerate(["aa", "aa", "bb", "cc"] * 20)
    ]
    return table(
        spark,
        [
            *rows,
            *rows[:4],
            (None, None, "dd"),
            (90, "123", "ee"),
            (91, "no label", None),
        ],
        SCHEMA,
    )


@pytest.fixture(scope="module")
def model(docs):
    return LanguageModel.fit(docs)


def test_identifies_unseen_texts_ignoring_case_and_punctuation(spark, model):
    texts = [
        generate_text(seed, 20, syllables)
        for syllables in SYLLABLES.values()
        for seed in range(500, 510)
    ]
    rows = collect_by_id(
        model.identify(
            make_documents_df(
                spark, texts + [text.upper().replace(" ", "!! ") for text in texts]
            )
        )
    )
    assert [rows[doc_id].language for doc_id in range(60)] == [
        lang for lang in SYLLABLES for _ in range(10)
    ] * 2
    assert all(0.9 < row.confidence <= 1 for row in rows.values())


def test_low_margin_is_undetermined_and_ties_prefer_most_frequent_language(
    spark, model
):
    row = model.identify(make_documents_df(spark, ["q"])).first()
    assert (row.best_guess, row.margin, row.language) == ("aa", 0, "und")


def test_classifies_long_document_using_full_text(spark, model):
    text = f"{generate_text(1, 20_000, SYLLABLES['aa'])} {generate_text(2, 100_000, SYLLABLES['bb'])}"
    assert model.identify(make_documents_df(spark, [text])).first().best_guess == "bb"


def test_texts_without_letters_are_undetermined(spark, model):
    rows = model.identify(
        table(spark, [(None, None), (1, ""), (1, ""), (2, "12 ² ?! 🙂")])
    ).collect()
    assert [row[1:] for row in rows] == [("und", 0, 0, "und")] * 4


def test_training_sample_is_bounded_and_independent_of_partitioning(docs):
    small_model = LanguageModel.fit(docs, sample_chars=3000)
    assert (
        list(small_model.dictionaries)[0] == "aa" and len(small_model.dictionaries) == 3
    )
    assert all(
        len(content.decode()) <= 3000 for content in small_model.dictionaries.values()
    )
    assert small_model == LanguageModel.fit(docs.repartition(5), sample_chars=3000)
    with pytest.raises(ValueError, match="more than 2"):
        LanguageModel.fit(docs, max_languages=2)


def test_fit_and_identify_handle_empty_input(spark, model):
    assert model.identify(table(spark, [])).count() == 0
    assert (
        LanguageModel.fit(table(spark, [], SCHEMA))
        .identify(make_documents_df(spark, ["text"]))
        .first()
        .best_guess
        == "und"
    )
