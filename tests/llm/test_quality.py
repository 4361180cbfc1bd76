from collections import Counter

import numpy as np
import pandas as pd

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sort_by_id,
    documents,
    conflicting_columns_preserved,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    words_of,
)
from touchline.llm import queries
from touchline.llm.decision_lists import Condition, DecisionList, learn_decision_list
from touchline.llm.quality import apply_quality_rules, learn_quality_rules

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LABELS_SCHEMA = "doc_id long, quality int"


def plain_base(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_corpus_statistics_match_brute_force(spark, medium_dir):
    expected = [
        (row["doc_id"], *plain_base(row["text"]))
        for row in read_table_rows(medium_dir, "documents")
    ]
    actual = sort_by_id(queries.quality_verdicts(spark, medium_dir))
    assert [tuple(row[:7]) for row in actual] == sorted(expected)
    assert not any(row.kept and row.base_failed for row in actual)


def test_edge_case_statistics_match_brute_force(spark):
    boundary_text = (
        f"{generate_text(1, 9)} {generate_text(2, 42)} {generate_text(1, 9)}"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n\na\n \n \na \na\r\na",
        "é " * 9,
        boundary_text,
        boundary_text,
        generate_text(3, 150_000),
    ]
    texts += [
        boundary_text.replace(generate_text(2, 42), generate_text(2, 41)),
        generate_text(4, 19),
        generate_text(4, 20),
    ]
    actual = sort_by_id(
        apply_quality_rules(
            with_conflicting_columns(documents(spark, texts), "kept", "n_words"),
            DecisionList(),
        )
    )
    assert [tuple(row[name] for name in BASE_COLUMNS) for row in actual] == list(
        map(plain_base, texts)
    )
    assert [row.kept for row in actual[-5:]] == [
        True,
        True,
        False,
        False,
        True,
    ] and conflicting_columns_preserved(actual)


def test_learned_rules_generalize_to_held_out_documents(spark, medium_dir):
    docs, labels = (
        queries.read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs, labels.where("doc_id % 2 = 0"))
    held_out_df = docs.join(labels.where("doc_id % 2 = 1"), "doc_id")
    predictions = (
        apply_quality_rules(held_out_df, rules).where("NOT base_failed").collect()
    )
    assert np.mean([row.kept for row in predictions if row.quality == 1]) >= 0.99
    assert np.mean([row.kept for row in predictions if row.quality == 0]) <= 0.15


def test_recovers_two_conjunctions_from_noisy_labels(spark):
    rng = np.random.default_rng(0)
    examples = pd.DataFrame(rng.random((6000, 4)), columns=list("abcd"))
    labels = examples.eval("(a > 0.6 and b <= 0.3) or c > 0.9").to_numpy()
    model = learn_decision_list(
        examples[:4000], (labels ^ (rng.random(6000) < 0.03))[:4000]
    )
    rule_features = [
        sorted({condition.statistic for condition in rule}) for rule in model.rules[:2]
    ]
    assert sorted(rule_features) == [["a", "b"], ["c"]]
    predictions = (
        spark.createDataFrame(examples[4000:])
        .select(model.first_rule().isNotNull())
        .collect()
    )
    assert np.mean(np.ravel(predictions) == labels[4000:]) >= 0.99


def test_reports_first_matching_rule(spark):
    rules = DecisionList(
        (
            (Condition("a", True, 1.0), Condition("b", False, 2.0)),
            (Condition("a", True, 0.5),),
        )
    )
    df = spark.createDataFrame(
        [(2, 2), (2, 3), (0, 0), (None, 0)], "a int, b int"
    ).select(rules.first_rule())
    assert [row[0] for row in df.collect()] == [
        "a > 1.0 AND b <= 2.0",
        "a > 0.5",
        None,
        None,
    ]


def test_handles_edge_case_labels_and_empty_tables(spark):
    # Inject symbols to simulate low-quality text.
    texts = [
        generate_text(seed, 40).replace(" ", "### " if seed < 6 else " ")
        for seed in range(20)
    ]
    docs = documents(
        spark, [*texts, texts[0], None, texts[1]], ids=[*range(20), 0, 20, None]
    )
    labels = [(i, int(i >= 6)) for i in range(21)] + [
        (0, 1),
        (7, None),
        (None, 0),
        (99, 0),
    ]
    rules = learn_quality_rules(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert [
        row.doc_id for row in sort_by_id(apply_quality_rules(docs, rules).where("kept"))
    ] == list(range(6, 20))
    assert (
        learn_quality_rules(docs, spark.createDataFrame([], LABELS_SCHEMA))
        == DecisionList()
    )
    assert apply_quality_rules(documents(spark, []), rules).collect() == []
