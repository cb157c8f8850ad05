"""Test benchmark leak detection against a brute-force comparison of every window with every item."""

from __future__ import annotations

import random
from collections import Counter

import regex

from casemart.llm import decontamination, simhash
from casemart.llm.decontamination import (
    flag_contaminated,
    drop_contaminated,
    find_leaks,
)
from casemart.storage.workspace import ScratchSpace
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import create_df, get_shuffle_row_counts, collect_row_counts


def tokenize(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def shingles(tokens, item=range(100)):
    width = len(item) if len(item) < 5 else min(max(len(item) // 13, 2), 5)
    return {
        " ".join(tokens[start : start + width])
        for start in range(len(tokens) - width + 1)
    }


def find_best_window(tokens, item):
    """Return (similarity, start, length) of the window most similar to the item, taking the earliest on ties."""
    item_ngrams, candidates = shingles(item, item), []
    for start in range(max(len(tokens) - len(item), 0) + 1):
        window = tokens[start : start + len(item)]
        ngrams = shingles(window, item)
        candidates.append(
            (
                sum(map(len, ngrams & item_ngrams))
                / sum(map(len, ngrams | item_ngrams)),
                -start,
                len(window),
            )
        )
    similarity, start, length = max(candidates)
    return similarity, -start, length


def make_contaminated_corpus():
    rng = random.Random(1)

    def make_words(count):
        return [
            "".join(rng.choices("abcdé", k=rng.randrange(1, 9))) for _ in range(count)
        ]

    items = [make_words(count) for count in (5, 14, 30, 30, 60, 150, 150)] + [
        make_words(6) * 5
    ]
    texts = [" ".join(make_words(100)) for _ in range(20)]
    for item in items:
        texts += [
            " ".join(item),
            ",\n".join([*make_words(125), *item]).upper(),
            " ".join(item[1:]),
        ]
        texts += [
            " ".join(
                [*item[: len(item) // 2], *make_words(40), *item[len(item) // 2 :]]
            )
        ]
        for edit_count in (1, 2, 3, 4):
            edited = list(item)
            for position in rng.sample(range(len(item)), edit_count):
                edited[position : position + 1] = make_words(rng.randrange(3))
            texts.append(
                " ".join(
                    [
                        *make_words(rng.randrange(200)),
                        *edited,
                        *make_words(rng.randrange(9)),
                    ]
                )
            )
    texts.append(" ".join([*items[2], *make_words(5000), *items[1], *items[2]]))
    leak = " ".join(items[1])
    rows = [
        *enumerate(texts),
        *make_edge_case_rows(rng),
        (None, leak),
        (0, leak),
        (0, leak),
    ]
    benchmark = [
        *enumerate(map(" ".join, items)),
        (1, leak),
        (None, leak),
        (50, None),
        (51, ""),
        (52, "one"),
    ]
    return rows, benchmark


def create_benchmark_df(spark, items):
    return with_clashing_columns(create_df(spark, "item_id long, text string", items))


def test_leaks_match_brute_force(spark):
    rows, items = make_contaminated_corpus()
    expected = {
        (doc_id, text, item_id): window
        for doc_id, text in rows
        for tokens in [tokenize(text)]
        for doc_ngrams in [shingles(tokens)]
        for item_id, item in items
        if doc_ngrams & shingles(tokenize(item)) or 0 < len(tokenize(item)) < 5
        if (window := find_best_window(tokens, tokenize(item)))[0] >= 0.8
    }
    assert sum(window[0] < 0.9 for window in expected.values()) >= 5

    docs = documents(spark, rows)
    leaks = find_leaks(docs, create_benchmark_df(spark, items))
    assert collect_row_counts(leaks.drop("text_hash")) == Counter(
        (key[0], key[2], *w) for key, w in expected.items()
    )
    leak_counts = Counter(key[:2] for key in expected)
    flags = flag_contaminated(docs, leaks).select("doc_id", "contaminated", "n_items")
    assert collect_row_counts(flags) == Counter(
        (row[0], row in leak_counts, leak_counts[row]) for row in rows
    )
    clean_docs = drop_contaminated(docs, leaks)
    assert clean_docs.columns == docs.columns
    assert collect_row_counts(clean_docs.select("doc_id", "text")) == Counter(
        r for r in rows if r not in leak_counts
    )


def test_empty_benchmark_produces_no_leaks(spark):
    assert find_leaks(
        documents(spark, make_contaminated_corpus()[0]), create_benchmark_df(spark, [])
    ).isEmpty()


def test_empty_corpus_returns_empty_results(spark):
    docs = documents(spark, [])
    leaks = find_leaks(docs, create_benchmark_df(spark, [(1, "one two")]))
    assert (
        flag_contaminated(docs, leaks).isEmpty()
        and drop_contaminated(docs, leaks).isEmpty()
    )


def test_detects_short_unspaced_and_edited_items(spark):
    rng = random.Random(2)

    def make_words(count):
        return [
            "".join(rng.choices("abcdefgh", k=rng.randrange(3, 9)))
            for _ in range(count)
        ]

    short_items = [
        "Guernica",
        "Painted Guernica",
        "Who painted Guernica?",
        "So who painted Guernica",
        "水的沸点是多少摄氏度？",
    ]
    rows = [
        (0, "I ask: so, who painted GUERNICA"),
        (1, "请问水的沸点是多少摄氏度呢"),
        (2, "Who painted it? 水的冰点是零度"),
    ]
    items = list(enumerate(short_items))
    expected = set()
    for item_id in range(10, 610):
        item = make_words(30 if item_id < 50 else rng.randrange(16, 120))
        edited = list(item)
        for position in (
            [15]
            if item_id < 50
            else rng.sample(range(len(item) - 3), rng.randint(1, 3))
        ):
            edited[position : position + 1] = make_words(
                1 if item_id < 50 else rng.randrange(3)
            )
        tokens = [*make_words(5), *edited, *make_words(5)]
        items.append((item_id, " ".join(item)))
        rows.append((item_id, " ".join(tokens)))
        expected |= (
            {(item_id, item_id)} if find_best_window(tokens, item)[0] >= 0.8 else set()
        )

    actual = set(
        collect_row_counts(
            find_leaks(
                documents(spark, rows), create_benchmark_df(spark, items)
            ).select("doc_id", "item_id")
        )
    )
    assert actual - expected == {(0, 0), (0, 1), (0, 2), (0, 3), (1, 4)}
    assert actual >= {(item_id, item_id) for item_id in range(10, 50)}
    assert len(actual & expected) >= 0.99 * len(expected) > 250


def test_corpus_is_not_shuffled_when_benchmark_is_too_large_to_broadcast(
    spark, configure, monkeypatch
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    monkeypatch.setattr(decontamination, "broadcast_if_few", lambda df: df)
    text_expr = (
        "array_join(transform(sequence(1, 40), n -> hex(hash(id, n))), ' ') AS text"
    )
    benchmark = spark.range(2000).selectExpr("id AS item_id", text_expr)
    docs = spark.range(1990, 12_000).selectExpr("id AS doc_id", text_expr)
    with ScratchSpace(spark, "leaks") as scratch:
        candidates = decontamination._find_candidate_windows(
            docs,
            decontamination._prepare_benchmark_items(benchmark, 5, 0.8),
            5,
            scratch,
        )
        assert {row.doc_id for row in candidates.collect()} == set(range(1990, 2000))
    assert max(get_shuffle_row_counts(candidates, "doc_id")) < 0.01 * 40 * 10_000


def test_simhash_blocking_finds_each_pair_within_hamming_radius_once(spark):
    rng = random.Random(1)
    items = [rng.getrandbits(128) for _ in range(40)]
    masks = [
        sum(1 << bit for bit in rng.sample(range(128), count)) for count in range(40)
    ]
    for _ in range(200):
        flip_counts = zip(range(0, 128, 32), rng.sample([5, 6, 6, 6], 4))
        masks.append(
            sum(
                1 << offset + bit
                for offset, count in flip_counts
                for bit in rng.sample(range(32), count)
            )
        )
    windows = [rng.choice(items) ^ mask for mask in masks]

    def create_fingerprint_df(id_column, values):
        rows = [
            (n, 1, [value >> shift & 0xFFFFFFFF for shift in range(0, 128, 32)])
            for n, value in enumerate(values)
        ]
        return create_df(
            spark, f"{id_column} int, size int, fingerprint array<long>", rows
        )

    with ScratchSpace(spark, "pairs") as scratch:
        join_inputs = create_fingerprint_df("window", windows), create_fingerprint_df(
            "item", items
        )
        pairs = collect_row_counts(
            simhash.find_similar_pairs(*join_inputs, "size", scratch)
        )
    distances = {
        (w, i): (a ^ b).bit_count()
        for w, a in enumerate(windows)
        for i, b in enumerate(items)
    }
    assert {
        pair
        for pair, distance in distances.items()
        if distance <= simhash.HAMMING_RADIUS
    } <= pairs.keys()
    assert set(pairs.values()) == {1} and max(distances[pair] for pair in pairs) < 40


def test_unrelated_fingerprints_have_low_collision_probability():
    assert 4 * sum(0.5 ** mask.bit_count() for mask in simhash._MASKS) < 0.004


def test_job_flags_documents_containing_benchmark_items(results, sample):
    items = [
        " ".join(tokenize(text))
        for (text,) in read_sample_rows(sample, "benchmark", "text")
    ]
    texts = {
        n: " ".join(tokenize(text))
        for n, text in read_sample_rows(sample, "documents", "doc_id", "text")
    }
    expected = Counter(
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    )
    assert any(is_contaminated for _, is_contaminated in expected)
    assert (
        collect_row_counts(results["benchmark_leaks"].select("doc_id", "contaminated"))
        == expected
    )
