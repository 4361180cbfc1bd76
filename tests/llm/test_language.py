import zlib

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sort_by_id,
    documents,
    conflicting_columns_preserved,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from touchline.llm import queries
from touchline.llm.language import identify_languages, train_language_filter


def generate_language_text(language_id: int, seed: int, n_words: int) -> str:
    """Generate text in the synthetic language identified by ``language_id``."""
    syllables = generate_text(
        -language_id - 1, 12, syllables=" ".join("abcdefghijklmnopqrstuvwxyzäé")
    )
    return generate_text(seed, n_words, syllables)


def test_identifies_language_of_held_out_documents(spark, medium_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(medium_dir, "documents")
    }
    actual = sort_by_id(queries.document_languages(spark, medium_dir))
    assert [(row.doc_id, row.held_out) for row in actual] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 3 == 1) for doc_id in labels
    ]
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in actual if row.held_out])
        >= 0.98
    )
    assert all(0 <= row.score <= 1 for row in actual)


def test_distinguishes_more_than_eight_languages(spark):
    languages = [f"l{i}" for i in range(19)]
    model = train_language_filter(
        documents(
            spark,
            [generate_language_text(i, 0, 500) for i in range(19)],
            langs=languages,
        )
    )
    actual = sort_by_id(
        identify_languages(
            documents(
                spark, [generate_language_text(i, 1, 8).upper() for i in range(19)]
            ),
            model,
        )
    )
    assert [row.lang_pred for row in actual] == languages


def test_score_matches_known_ngram_fraction_despite_false_positives(spark):
    def extract_ngrams(text):
        return [
            f" {text} "[i : i + n] for n in (3, 4) for i in range(len(text) + 3 - n)
        ]

    letters = " ".join("abcdefghijklmnopqrstuvwxyz")
    train_text = generate_text(0, 1500, letters)
    test_text = generate_text(1, 20_000, letters)
    known_fraction = np.isin(
        extract_ngrams(test_text), extract_ngrams(train_text)
    ).mean()
    for cell_bits, tolerance in ((24, 1e-4), (13, 0.03)):
        model = train_language_filter(
            documents(spark, [train_text], langs=["xx"]), cell_bits=cell_bits
        )
        assert identify_languages(
            documents(spark, [test_text]), model
        ).first().score == pytest.approx(known_fraction, abs=tolerance)
    assert model.false_positive_rates()[0] > 0.4


def test_assigns_language_only_to_texts_containing_letters(spark):
    train_texts = [
        generate_language_text(0, 0, 900),
        generate_language_text(1, 0, 300),
        generate_language_text(1, 0, 300),
        None,
        generate_language_text(2, 0, 50),
    ]
    model = train_language_filter(
        documents(spark, train_texts, langs=["large", "small", "small", "unseen", None])
    )
    assert model.languages == ("large", "small")
    texts = [
        *EDGE_CASE_TEXTS,
        "ж",
        f"{generate_language_text(0, 1, 20_000)} {generate_language_text(1, 1, 100_000)}",
    ]
    actual = sort_by_id(
        identify_languages(
            with_conflicting_columns(documents(spark, texts), "score"), model
        )
    )
    assert [row.lang_pred != "und" for row in actual] == [
        any(map(str.isalpha, text or "")) for text in texts
    ]
    assert all(
        row.score == 0 for row in actual if row.lang_pred == "und"
    ) and conflicting_columns_preserved(actual)
    assert (actual[-2].lang_pred, actual[-2].score, actual[-1].lang_pred) == (
        "large",
        0,
        "small",
    )


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    model = train_language_filter(documents(spark, []))
    assert identify_languages(documents(spark, []), model).collect() == []
    assert identify_languages(documents(spark, ["word"], ids=[None]), model).first()[
        -2:
    ] == ("und", 0)
