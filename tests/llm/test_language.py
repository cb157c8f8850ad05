"""Tests for cross-parsing against a naive search, and for held-out accuracy. The languages are synthetic."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casemart.llm import language
from casemart.llm.language import (
    Automaton,
    identify_languages,
    filter_by_language,
    train_languages,
)
from tests.llm.corpora import documents, read_sample_rows
from tests.support import collect_by_key, collect_row_counts

SYLLABLES = {
    "ka": ["ka", "ki", "ro", "ta"],
    "zu": ["zu", "schü", "ro", "lé"],
    "жи": ["жи", "да", "но"],
}


def generate_text(rng, lang, num_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(num_words)
    )


def reference_phrases(text, sample):
    num_phrases = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        num_phrases, start = num_phrases + 1, end
    return num_phrases


def repeated_text_strategy(alphabet, min_size):
    return st.builds(
        str.__mul__,
        st.text(alphabet, min_size=min_size, max_size=60),
        st.sampled_from([1, 7, 90]),
    )


@settings(deadline=None)
@given(
    repeated_text_strategy("abc", 1),
    st.lists(repeated_text_strategy("abcd", 0), min_size=1, max_size=4),
)
def test_automaton_counts_longest_matches(sample, texts):
    table = language._build_automaton(
        pa.table({"lang": ["x"], "position": [1], "text": [sample]})
    )
    automaton = Automaton("x", len(sample), table["transitions"][0])
    (counts,) = language._count_phrases(
        *language._normalise_bytes(pa.array(texts)), [automaton]
    )
    assert counts.tolist() == [reference_phrases(text, sample) for text in texts]


def test_labels_and_scores_match_reference_cross_parse(spark):
    rng = random.Random(3)
    samples = {"ka": generate_text(rng, "ka", 300), "zu": generate_text(rng, "zu", 200)}
    labelled = documents(
        spark, [(1, text, lang) for lang, text in samples.items()], "lang string"
    )
    automata = train_languages(labelled, excerpt_chars=10_000)
    mixtures = (rng.choices(list(samples), [weight, 20], k=500) for weight in range(60))
    texts = [
        samples["ka"],
        "ro" * 2000,
        *(" ".join(generate_text(rng, lang, 1) for lang in mix) for mix in mixtures),
    ]
    expected = {}
    for doc_id, text in enumerate(map(str.encode, texts)):
        phrase_counts = [
            reference_phrases(text, sample.encode()) for sample in samples.values()
        ]
        bits_per_phrase = [
            math.log2(len(sample.encode()) + 256) for sample in samples.values()
        ]
        costs = [
            count * bits / max(bits_per_phrase)
            for count, bits in zip(phrase_counts, bits_per_phrase)
        ]
        best = costs.index(min(costs))
        compression_gain = 1 - (phrase_counts[best] - 2) / (
            automata[best].shuffled_rate * len(text)
        )
        score = min(max(10 * compression_gain, 0), 1) / sum(
            math.exp(costs[best] - cost) for cost in costs
        )
        expected[doc_id] = (automata[best].lang, pytest.approx(score))
    predictions = identify_languages(documents(spark, enumerate(texts)), automata)
    assert (
        collect_by_key(predictions.select("document.doc_id", "lang_pred", "score"))
        == expected
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    langs = ["ka"] * 700 + ["zu"] * 10 + ["жи"] * 10
    rows = [(n, generate_text(rng, lang, 40), lang) for n, lang in enumerate(langs)]
    return documents(
        spark,
        [*rows, (None, "12 34", "digits"), (1, "kaka", None), (1, None, "ka")],
        "lang string",
    )


@pytest.fixture(scope="module")
def automata(labelled):
    return train_languages(labelled)


def test_training_limits_sample_size_and_language_count(labelled, automata):
    assert [automaton.lang for automaton in automata] == list(SYLLABLES)
    assert automata[0].sample_bytes <= 500 * 201
    with pytest.raises(ValueError, match="more than 2"):
        train_languages(labelled, max_languages=2)


def test_identifies_and_filters_edge_case_texts(spark, automata):
    rng = random.Random(2)
    expected = {
        **dict.fromkeys([None, "", " \n", "12 + 3 €"], "und"),
        **{generate_text(rng, lang, 5): lang for lang in SYLLABLES},
        "KAKITA, TAKIRO!": "ka",
        f"{generate_text(rng, 'ka', 5000)} {generate_text(rng, 'zu', 50_000)}": "zu",
    }
    docs = documents(spark, [(None, text) for text in expected] * 2)
    result = identify_languages(docs, automata, ["text"]).collect()
    assert Counter((row.document.text, row.lang_pred) for row in result) == Counter(
        list(expected.items()) * 2
    )
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.9 < row.score <= 1
        for row in result
    )

    filtered = filter_by_language(docs, automata, ["ka", "жи"])
    assert filtered.columns == docs.columns
    assert collect_row_counts(filtered.select("text")) == {
        (text,): 2 for text, lang in expected.items() if lang in ("ka", "жи")
    }


def test_unseen_scripts_and_random_letters_score_low(spark, automata):
    letters = "".join(random.Random(4).choices("abcdefghijklmnopqrstuvwxyz ", k=300))
    docs = documents(
        spark, enumerate(["这是一个没有学过的句子", "αυτό δεν το έμαθε ποτέ", letters])
    )
    assert max(row.score for row in identify_languages(docs, automata).collect()) < 0.5


def test_filter_requires_trained_language(spark):
    with pytest.raises(ValueError, match="no language has been learned"):
        filter_by_language(documents(spark, [(1, "kaka")]), [])


def test_ties_resolve_to_first_sorted_label(spark):
    duplicates = documents(
        spark, [(1, "same text", "b"), (2, "same text", "a")], "lang string"
    )
    assert collect_row_counts(
        identify_languages(duplicates, train_languages(duplicates)).drop("document")
    ) == {("a", 0.5): 2}


def test_handles_empty_inputs(spark, automata):
    empty_docs = documents(spark, [], "lang string")
    assert train_languages(empty_docs) == []
    assert identify_languages(empty_docs, automata).isEmpty()
    assert collect_row_counts(
        identify_languages(documents(spark, [(1, "kaka")]), []).drop("document")
    ) == {("und", 0): 1}


def test_job_is_accurate_on_held_out_documents(results, sample):
    labels = dict(read_sample_rows(sample, "documents", "doc_id", "lang"))
    result = collect_by_key(results["document_languages"])
    assert {n: row[0] for n, row in result.items()} == {
        n: zlib.crc32(str(n).encode()) % 5 == 0 for n in labels
    }
    is_correct = [
        lang == labels[doc_id]
        for doc_id, (held_out, lang, _) in result.items()
        if held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
