"""Token shards give back exactly what the tokenizer makes of each whole text."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from casemart.llm import tokenizing
from casemart.llm.token_store import TokenStore
from casemart.llm.tokenizing import Encoder, Vocabulary
from tests.llm.corpora import (
    documents,
    id_order,
    make_edge_case_rows,
    read_sample_rows,
    join_with_random_whitespace,
    words,
)
from tests.support import create_df, collect_by_key, collect_row_counts


def load_vocabulary(name: str) -> Vocabulary:
    return Vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], name), 1, name.startswith("word")
    )


def encode_rows(rows, name="word_bpe_49k.json"):
    tokenizer = Tokenizer.from_file(load_vocabulary(name).path)
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        yield doc_id, np.array([*ids, 1], "<u4").tobytes()


def corpus():
    chance = random.Random(1)
    texts = [
        join_with_random_whitespace(chance, words(chance, chance.randrange(80)))
        for _ in range(100)
    ]
    texts += [
        "it 's IT'S e \u0301 e\u0301 ΟΔΟΣ ΟΔΟΣ. İ",
        "a<|endoftext|>b <|startoftext|>",
        '"\x1c\x85\u2003" 12',
    ]
    texts += ["x" * 300, "Plain, élan. ẞ! \u0958? ǅ;"]
    return [
        *zip(chance.sample(range(1000), len(texts)), texts),
        *make_edge_case_rows(chance, 5000),
    ]


@pytest.mark.parametrize(
    "rows, name",
    [
        (corpus, "word_bpe_49k.json"),
        (corpus, "byte_bpe_50k.json"),
        (list, "word_bpe_49k.json"),
    ],
)
def test_a_round_trip_keeps_every_id_in_order(spark, computed, tmp_path, rows, name):
    def work(rows, name):
        folder = str(tmp_path / f"{rows.__name__}-{name}")
        return (
            TokenStore.write(
                documents(spark, rows()), folder, load_vocabulary(name), 5000
            )
            .documents()
            .collect()
        )

    read = sorted(computed(work), key=lambda row: row.start)
    assert Counter((row.doc_id, row.ids) for row in read) == Counter(
        encode_rows(rows(), name)
    )
    assert [row.doc_id for row in read] == sorted(
        (doc_id for doc_id, _ in rows()), key=id_order
    )
    assert [row.start + row.n_tokens for row in read] == np.cumsum(
        [len(row.ids) // 4 for row in read]
    ).tolist()


def test_a_word_cache_that_keeps_overflowing_changes_no_id(monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_WORDS", 50)
    chance = random.Random(2)
    letters = [*"abeSt İΣé.,?'1  \n\x0b\xa0\u0301\u0958", "</w>", "<|endoftext|>"]
    batches = [
        ["".join(chance.choices(letters, k=length)) for length in range(30)]
        for _ in range(40)
    ]
    encoder = Encoder(load_vocabulary("word_bpe_49k.json"))
    ours = (encoder.ids_of(pa.chunked_array([texts])) for texts in batches)
    expected = encode_rows((None, text) for texts in batches for text in texts)
    assert [
        part.tobytes() for ids, bounds in ours for part in np.split(ids, bounds[1:-1])
    ] == [e for _, e in expected]


def test_the_files_can_be_counted_searched_and_read_at_any_position(spark, tmp_path):
    rows = sorted(corpus()[:100])
    TokenStore.write(
        documents(spark, rows),
        str(tmp_path / "store"),
        load_vocabulary("word_bpe_49k.json"),
        5000,
    )
    tokens = [
        (doc_id, token)
        for doc_id, ids in encode_rows(rows)
        for token in np.frombuffer(ids, "<u4").tolist()
    ]
    counts = Counter(token for _, token in tokens)
    ((common, _),) = counts.most_common(1)

    store = TokenStore(spark, str(tmp_path / "store"))
    assert (
        len(list(tmp_path.glob("store/shards/*.zstd.parquet")))
        == store.manifest.count()
        > 3
    )
    assert collect_by_key(store.counts([1, common, 49_000])) == {
        1: 100,
        common: counts[common],
        49_000: 0,
    }
    assert collect_row_counts(store.occurrences(common)) == Counter(
        (n, *t) for n, t in enumerate(tokens) if t[1] == common
    )
    wanted = [*range(0, len(tokens), 7), len(tokens) - 1]
    positions = create_df(spark, "position long", zip([*wanted, -1, len(tokens), None]))
    assert collect_by_key(store.tokens_at(positions)) == {
        position: tokens[position] for position in wanted
    }


def test_the_job_describes_what_was_written(results, sample):
    expected, start = {}, 0
    for doc_id, ids in encode_rows(
        sorted(read_sample_rows(sample, "documents", "doc_id", "text"))
    ):
        expected[doc_id] = (start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    assert collect_by_key(results["token_shards"]) == expected
