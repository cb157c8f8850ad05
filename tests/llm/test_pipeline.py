"""End-to-end tests for the pipeline stages, using sample documents and edge-case rows."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from casemart.storage.workspace import materialize
from tests.llm.corpora import documents, read_sample_rows
from tests.support import get_sample_folder, collect_row_counts

COLUMNS = "lang string, source string, n_chars long"


def planted():
    """Return the sample documents plus synthetic rows whose IDs indicate which stage should drop them."""
    folder = get_sample_folder("sf0.001")
    rows = read_sample_rows(
        folder, "documents", "doc_id", "text", "lang", "source", "n_chars"
    )
    (benchmark_text,), *_ = read_sample_rows(folder, "benchmark", "text")
    longest = max((row[1] for row in rows), key=lambda text: len(set(text.split())))
    reversed_text = " ".join(reversed(longest.split()))
    added = {
        1000: None,
        1001: "",
        1002: "1 + 1",
        2000: longest,
        2001: f"{longest} the end",
        3000: f"the {benchmark_text}",
    }
    return [
        *rows,
        rows[1],
        *(
            (n, text, None, None, None)
            for n, text in (added | {None: reversed_text}).items()
        ),
    ]


@pytest.mark.parametrize("rows", [planted, list])
def test_each_stage_processes_previous_stage_output(spark, computed, rows):
    def run_stages(rows):
        docs = documents(spark, rows(), COLUMNS)
        results = [(docs.columns, docs.collect())]
        for name, stage in corpus_pipeline.STAGES:
            docs = materialize(stage(spark, docs, get_sample_folder("sf0.001")), name)
            results.append((docs.columns, docs.collect()))
        return results

    *snapshots, (_, tokens) = computed(run_stages)
    assert all(columns == snapshots[0][0] for columns, _ in snapshots)
    raw, filtered, deduped, clean, mixed = (
        Counter(row.doc_id for row in output) for _, output in snapshots
    )
    assert Counter(row.doc_id for row in tokens) == mixed
    if not raw:
        assert not mixed
        return
    assert set(raw - filtered) == {1000, 1001, 1002}
    assert {1, 2000, 2001} <= set(filtered - deduped) and max(deduped.values()) == 1
    assert (
        3000 in deduped - clean and None in clean and clean.total() > 0.8 * raw.total()
    )
    assert set(mixed) < set(clean) and 1 < max(mixed.values()) <= 3
    before, after = (
        sum(len(row.text.encode().split()) for row in output)
        for _, output in snapshots[-2:]
    )
    assert after == pytest.approx(before, abs=11)


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.keep_one_of_each_group, corpus_pipeline.mix_to_weights]
)
def test_tie_breaking_is_independent_of_row_order(spark, workers, stage):
    rows = [(1, "the same few words", lang, "web", 18) for lang in ("fr", "en", "it")]
    inputs = [
        documents(spark, ordered, COLUMNS).coalesce(1).drop("n_chars")
        for ordered in (rows, rows[::-1])
    ]
    forward_df, reversed_df = workers.map(lambda docs: stage(spark, docs, ""), inputs)
    assert (
        collect_row_counts(forward_df) == collect_row_counts(reversed_df)
        and forward_df.columns == inputs[0].columns
    )
    assert {row.lang for row in forward_df.collect()} == {"en"}


def test_unlabelled_corpus_uses_language_samples_or_warns(spark, tmp_path):
    texts = ["one two three", "один два три", "1 2 3"]
    docs = documents(
        spark, [(n, text, None, None, None) for n, text in enumerate(texts)], COLUMNS
    )
    with pytest.warns(UserWarning, match="no text is labelled"):
        assert (
            corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path)).count()
            == 2
        )
    samples = documents(spark, [(5, "one two three four", "en")], "lang string")
    samples.write.parquet(str(tmp_path / "language_samples.parquet"))
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(
            spark, docs, str(tmp_path)
        ).collect()
    ] == [0]
