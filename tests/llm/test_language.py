import random

import numpy as np
import pytest

from tallyworks.llm.language import fit_language_filters, identify_languages
from tallyworks.sources.tables import literal_table
from tests.llm.corpus import assert_row_wise_operator, collect_column, documents

SENTENCES = {
    "en": "the weather was warm and the children were playing in the garden with their friends",
    "de": "das wetter war schön und die kinder spielten mit ihren freunden draußen im garten",
    "el": "ο καιρός ήταν ζεστός και τα παιδιά έπαιζαν στον κήπο με τους φίλους τους",
    "hi": "मौसम गर्म था और बच्चे अपने दोस्तों के साथ बगीचे में खेल रहे थे",
}


def fit_filters(spark, rows, **kwargs):
    return fit_language_filters(
        literal_table(spark, rows, "lang string, text string"), **kwargs
    )


def generate_synthetic_text(language_id: int, seed: int, num_words: int) -> str:
    """Generate random words from a set of syllables specific to the given synthetic language."""
    syllables = [
        "".join(
            random.Random(language_id * 100 + n).choices("abcdefghiklmnoprstu", k=3)
        )
        for n in range(12)
    ]
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(syllables, k=2)) for _ in range(num_words))


@pytest.fixture(scope="module")
def filters(spark):
    return fit_filters(
        spark, [*SENTENCES.items(), (None, "unlabelled"), ("xx", None), ("yy", "123")]
    )


def test_identifies_language_of_unseen_sentences(spark, filters):
    texts = [
        "THE FRIENDS WERE WARM",
        "die freunde spielten draußen",
        "τα παιδιά στον κήπο",
        "बच्चे बगीचे में थे",
    ]
    assert sorted(filters.languages) == sorted(SENTENCES)
    assert collect_column(
        identify_languages(documents(spark, texts), filters), "lang_pred"
    ) == list(SENTENCES)


def test_only_texts_without_letters_are_undetermined(spark, filters):
    result = identify_languages(
        documents(spark, [None, "", " 42 ! ", "́ 😀", "漢"]), filters
    )
    assert collect_column(result, "lang_pred") == ["und"] * 4 + [filters.languages[0]]
    assert collect_column(result, "score") == [0.0] * 5


def test_prediction_uses_full_text_without_truncation(spark, filters):
    text = " ".join([SENTENCES["en"]] * 3000 + [SENTENCES["de"]] * 6000)
    assert collect_column(
        identify_languages(documents(spark, [text]), filters), "lang_pred"
    ) == ["de"]


def test_supports_more_than_eight_languages(spark):
    filters = fit_filters(
        spark, [(f"l{n}", generate_synthetic_text(n, 0, 800)) for n in range(19)]
    )
    result = identify_languages(
        documents(spark, [generate_synthetic_text(n, 1, 12) for n in range(19)]),
        filters,
    )
    assert collect_column(result, "lang_pred") == [f"l{n}" for n in range(19)]


def test_scores_are_corrected_for_filter_false_positive_rate(spark):
    rng = random.Random(0)
    training, unseen = (
        "".join(chr(rng.randrange(low, low + 3000)) for _ in range(900))
        for low in (0x4E00, 0x6E00)
    )
    filters = fit_filters(
        spark, [("big", training), ("en", SENTENCES["en"])], slot_bits=12
    )
    _, hit_rates = filters.shares(
        [unseen.encode(), f"{unseen} {SENTENCES['en'] * 2}".encode()]
    )
    assert filters.languages == ("big", "en") and filters.false_positive_rates[0] > 0.3
    assert np.all(hit_rates[0] < 0.07) and hit_rates[1].argmax() == 1


def test_tie_break_prefers_language_with_more_training_text(spark):
    filters = fit_filters(
        spark, [("a", "same words"), ("b", "same words"), ("b", "same words")]
    )
    assert collect_column(
        identify_languages(documents(spark, ["same words"]), filters), "lang_pred"
    ) == ["b"]


def test_empty_training_set_predicts_undetermined(spark):
    assert collect_column(
        identify_languages(documents(spark, ["words"]), fit_filters(spark, [])),
        "lang_pred",
    ) == ["und"]


def test_handles_edge_case_rows(spark, filters):
    assert_row_wise_operator(
        spark, lambda docs: identify_languages(docs, filters), ["lang_pred", "score"]
    )
