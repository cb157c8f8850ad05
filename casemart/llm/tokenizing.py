"""Turning a batch of texts into token ids, inside a task."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from casemart.llm.arrays import lengths_to_offsets
from casemart.llm.units import Words, binary_column, flat_bytes

# Each Python worker keeps at most this many words with their ids, in at most this many bytes. Beyond
# 2**20 words, the hash table that numbers them would take four times the memory.
_CACHE_WORDS, _CACHE_BYTES = 900_000, 48 << 20
_WORDS_PER_CALL = 256
# Nearly all words are letters alone, or letters and one of these marks.
_PLAIN_WORD = r"^\pL+[.,;:!?]?$"
_CLOSING_MARK = r"[.,;:!?]$"


@dataclass(frozen=True)
class Vocabulary:
    """A file of the ``tokenizers`` library, at a path that every executor has, and the id that ends a text.

    Set ``drops_white_space`` for a tokenizer that splits at white space and discards it. Each distinct
    word is then encoded once, which gives the same ids several times faster.
    """

    path: str
    end_id: int
    drops_white_space: bool = False


class Encoder:
    """A loaded tokenizer, with the ids of the words that it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_file(vocabulary.path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = self._word_ids = pa.array([], pa.large_binary())
        whole, *words = self._encode(
            [b"one two\n\tthree", b"one", b"two", b"three"]
        ).to_pylist()
        if vocabulary.drops_white_space and whole != b"".join(words):
            raise ValueError(f"{vocabulary.path} does not drop white space")
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        ids = self._tokenizer.get_vocab()
        self._ends_piece = np.zeros(max(ids.values()) + 1, bool)
        self._ends_piece[
            [ids[token] for token in ids if suffix and token.endswith(suffix)]
        ] = True

    def ids_of(self, texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the texts end to end, each followed by the end id, and their bounds."""
        if self._vocabulary.drops_white_space:
            words = Words(texts)
            data, bounds = flat_bytes(self._look_up(words.column()))
            bounds = bounds[words.bounds]
        else:
            data, bounds = flat_bytes(self._encode(texts.to_pylist()))
        ids, bounds = data.view(np.uint32), bounds // 4
        return np.insert(ids, bounds[1:], self._vocabulary.end_id), bounds + np.arange(
            len(bounds)
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """The ids of each word. Numbering the known words first leaves the new ones at the end."""
        while (
            len(self._words) > _CACHE_WORDS
            or self._words.nbytes + self._word_ids.nbytes > _CACHE_BYTES
        ):
            # Frequent words were met early, so the latest are the ones to forget.
            kept = len(self._words) * 7 // 8
            self._words, self._word_ids = self._words[:kept], self._word_ids[:kept]
        known = len(self._words)
        coded = pa.concat_arrays([self._words, words]).dictionary_encode()
        word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(coded.dictionary[known:])]
        )
        self._words, self._word_ids = coded.dictionary, word_ids
        return self._word_ids.take(coded.indices[known:])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode plain words many to a call, which is cheaper, and the others one by one."""
        as_text = words.view(pa.large_string())
        plain = pc.match_substring_regex(as_text, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        pieces = 1 + pc.match_substring_regex(
            as_text.filter(plain), _CLOSING_MARK
        ).to_numpy(zero_copy_only=False)
        listed = words.to_numpy(zero_copy_only=False)
        plain_words = listed[plain].tolist()
        encoded = [self._encode(listed[~plain].tolist())]
        for start in range(0, len(plain_words), _WORDS_PER_CALL):
            call = slice(start, start + _WORDS_PER_CALL)
            encoded.append(self._encode_together(plain_words[call], pieces[call]))
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(plain, kind="stable"))
        )

    def _encode_together(self, words: list[bytes], pieces: np.ndarray) -> pa.Array:
        """Cut the ids of the joined words at the tokens that end a piece, if those are as many as expected."""
        ids = np.array(self._ids(b" ".join(words)), np.uint32)
        ends = np.append(0, np.flatnonzero(self._ends_piece[ids]) + 1)
        if len(ends) != pieces.sum() + 1:
            return self._encode(words)
        return binary_column(ids, ends[lengths_to_offsets(pieces)])

    def _encode(self, texts: list[bytes]) -> pa.Array:
        encoded = [self._ids(text) for text in texts]
        return binary_column(
            np.fromiter(chain(*encoded), np.uint32),
            lengths_to_offsets([len(ids) for ids in encoded]),
        )

    def _ids(self, text: bytes) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )[0].ids


@lru_cache(maxsize=1)
def encoder_for(vocabulary: Vocabulary) -> Encoder:
    """The encoder of this Python worker, which lasts from one task to the next."""
    return Encoder(vocabulary)
