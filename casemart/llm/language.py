"""Language identification by cross-parsing.

Each language has a suffix automaton, which accepts every substring of a sample of labelled text. A text
is parsed greedily from left to right into the longest phrases that an automaton accepts. Fewer phrases
mean a lower cross-entropy against that language (Ziv and Merhav, 1993). Counts are normalised by the
logarithm of the sample's length, because a longer sample gives longer matches by chance.

There is always a best-scoring language, so a text counts as a match only if it needs clearly fewer phrases
than a random baseline made by shuffling that language's own letters.
"""

from __future__ import annotations

import math
import random
import string
from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.llm import columns
from casemart.llm.arrays import expand_ranges, segment_ids
from casemart.llm.tasks import Columns, map_groups, map_chunks
from casemart.llm.units import flat_bytes

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
# Parsing is vectorised over lanes of _LANE bytes. Each lane's start state is guessed from the preceding
# _RUN_UP bytes, since parses that start at different offsets converge quickly.
_LANE, _RUN_UP = 256, 48
_SHUFFLED_BYTES = 4096
# A text gets full confidence if it needs this fraction fewer phrases per byte than the shuffled baseline.
_CONFIDENT_SAVING_RATIO = 0.1
_CHUNK_BYTES = 4 << 20
_AUTOMATON_SCHEMA = (
    "lang string, sample_bytes long, transitions binary, shuffled_rate double"
)
_TRANSITION_DTYPE = np.dtype([("state", "<i4"), ("byte", "u1"), ("target", "<i4")])
# Lowercase ASCII letters and map other ASCII bytes to a space. Non-ASCII bytes are unchanged.
_BYTE_NORMALISATION_TABLE = np.array(
    [
        ord(chr(byte).lower() if chr(byte) in string.ascii_letters else " ")
        for byte in range(128)
    ]
    + list(range(128, 256)),
    np.uint8,
)


@dataclass(frozen=True)
class Automaton:
    """The suffix automaton of one language's sample, with its shuffled baseline in phrases per byte."""

    lang: str
    sample_bytes: int
    transitions: bytes
    shuffled_rate: float = 1.0

    def phrases(self, lanes: np.ndarray, is_continuation: np.ndarray) -> np.ndarray:
        """Count the longest matches that start in each lane (column) of a zero-padded byte matrix.

        A lane flagged in ``is_continuation`` starts in the previous lane's final state. That state is guessed
        up front, and the lane is reparsed individually if the guess was wrong.
        """
        symbols, table, width = self._table()
        states = np.zeros(lanes.shape[1], np.int32)
        counts = np.zeros(lanes.shape[1], np.int32)
        for byte_row in lanes[-_RUN_UP:]:
            states = table.take(states + symbols.take(byte_row), mode="wrap")
        start_states = states = np.roll(states, 1) * is_continuation
        for byte_row in lanes:
            states = table.take(states + symbols.take(byte_row), mode="wrap")
            counts += states < width * width

        table_view = memoryview(table)
        for lane in np.flatnonzero(
            is_continuation & (start_states != np.roll(states, 1))
        ):
            while (
                lane < len(is_continuation)
                and is_continuation[lane]
                and start_states[lane] != states[lane - 1]
            ):
                start_states[lane] = state = int(states[lane - 1])
                visited = [
                    state := table_view[state + symbol]
                    for symbol in symbols.take(lanes[:, lane]).tolist()
                ]
                states[lane], counts[lane] = state, np.count_nonzero(
                    np.array(visited) < width * width
                )
                lane += 1
        return counts - (lanes == 0).sum(axis=0)

    def _table(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Build a dense transition table in which a byte that cannot extend a phrase starts a new one.

        The first ``width`` rows are the states just after the first byte of a phrase, so entering one of
        them counts as a new phrase. Row 0 and symbol 0 represent bytes that are absent from the sample.
        """
        transitions = np.frombuffer(self.transitions, _TRANSITION_DTYPE)
        root_transitions = transitions[transitions["state"] == 0]
        width = len(root_transitions) + 1
        symbols = np.zeros(256, np.int32)
        symbols[root_transitions["byte"]] = np.arange(1, width)
        table = np.tile(
            np.arange(width, dtype=np.int32) * width,
            (width + transitions["target"].max() + 1, 1),
        )
        table[width + transitions["state"], symbols[transitions["byte"]]] = (
            width + transitions["target"]
        ) * width
        table[1:width] = table[width + root_transitions["target"]]
        return symbols, table.ravel(), width


def has_letter() -> Column:
    return columns.text().rlike(_LETTER_PATTERN)


def train_languages(
    labelled_docs: DataFrame,
    *,
    sample_rows: int = 500,
    excerpt_chars: int = 200,
    max_languages: int = 200,
) -> list[Automaton]:
    """Build an automaton for each ``lang`` in a table of documents.

    Each language's sample is bounded: an excerpt of ``excerpt_chars`` characters, from a pseudorandom
    offset in each of up to ``sample_rows`` pseudorandom rows. With the defaults an automaton takes about 2 MB.
    To bound the total model size, more than ``max_languages`` labels raise ``ValueError``. Rows with a null
    label or no letters are ignored; if no rows remain, the result is empty.
    """
    docs = labelled_docs.select(
        columns.doc_id(), F.col("lang").cast("string"), columns.text()
    )
    docs = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN))
    docs = docs.withColumn("turn", F.xxhash64("doc_id", "text"))
    random_start = (
        F.pmod("turn", F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1))).cast(
            "int"
        )
        + 1
    )
    random_excerpt, first_letter_excerpt = (
        F.substr("text", start, F.lit(excerpt_chars))
        for start in (
            random_start,
            F.length(F.regexp_extract("text", r"^\P{L}*", 0)) + 1,
        )
    )
    excerpt = F.when(random_excerpt.rlike(_LETTER_PATTERN), random_excerpt).otherwise(
        first_letter_excerpt
    )
    # Sample the minimum row of each hash bucket to avoid shuffling all of a language's rows to one task.
    bucket = F.pmod(F.xxhash64("turn"), F.lit(sample_rows)).alias("position")
    candidates = docs.select(
        "lang", bucket, F.struct("turn", excerpt.alias("text")).alias("offer")
    )
    sample = candidates.groupBy("lang", "position").agg(
        F.min("offer")["text"].alias("text")
    )
    automata_df = map_groups(sample, "lang", _build_automaton, _AUTOMATON_SCHEMA)
    automata = automata_df.orderBy("lang").limit(max_languages + 1).collect()
    if len(automata) > max_languages:
        raise ValueError(f"there are more than {max_languages} different labels")
    return [
        Automaton(row.lang, row.sample_bytes, bytes(row.transitions), row.shuffled_rate)
        for row in automata
    ]


def identify_languages(
    docs: DataFrame,
    automata: Sequence[Automaton],
    keep_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Predict each row's language, returning ``document`` (a struct of ``keep_cols``), ``lang_pred`` and ``score``.

    Predictions use the full text and no other column. The score is the best language's softmax probability
    over the negated normalised phrase counts. It is scaled down to 0 for a text that this language parses no
    better than its shuffled baseline, such as one in an unseen script. Ties go to the first label. A text that
    is null or has no letters is ``und`` with score 0, as is every text if there are no automata. Null and
    duplicate ids have no effect, and empty input gives an empty result.
    """
    model = docs.sparkSession.sparkContext.broadcast(list(automata))
    contains_letter = has_letter().alias("legible")
    inputs = docs.select(
        F.struct(*keep_cols).alias("document"), columns.text_bytes(), contains_letter
    )

    def predict_chunk(chunk: pa.Table, _: int) -> Columns:
        return {"document": chunk["document"], **_predict(chunk, model.value)}

    schema = f"{inputs.select('document').schema.toNullable().toDDL()}, lang_pred string, score double"
    return map_chunks(inputs, predict_chunk, schema, _CHUNK_BYTES)


def filter_by_language(
    docs: DataFrame,
    automata: Sequence[Automaton],
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, that are in one of ``languages`` (by default, any trained language).

    Texts that are null, empty or have no letters are dropped, and duplicate rows are evaluated independently.
    Empty input gives an empty result. Empty ``automata`` raises ``ValueError``, since every row would be dropped.
    """
    if not automata:
        raise ValueError(
            "no language has been learned; train on a table with labelled text"
        )
    allowed = (
        [automaton.lang for automaton in automata]
        if languages is None
        else list(languages)
    )
    is_match = (
        F.col("lang_pred").isin(allowed)
        & (F.col("lang_pred") != UNDETERMINED)
        & (F.col("score") >= min_score)
    )
    return (
        identify_languages(docs, automata, ["*"]).where(is_match).select("document.*")
    )


def _normalise_bytes(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalised bytes, with consecutive spaces collapsed, and the resulting length of each text."""
    data, offsets = flat_bytes(texts)
    data = _BYTE_NORMALISATION_TABLE[data]
    is_space = data == ord(" ")
    is_extra_space = np.zeros(len(data) + 1, bool)
    is_extra_space[1:-1] = is_space[1:] & is_space[:-1]
    is_extra_space[offsets] = False
    return data[~is_extra_space[:-1]], np.diff(
        offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets)
    )


def _count_phrases(
    data: np.ndarray, lengths: np.ndarray, automata: Sequence[Automaton]
) -> np.ndarray:
    """Count the phrases per automaton and text, given the concatenated texts and their lengths."""
    lane_counts = -(-lengths // _LANE)
    text_ids = segment_ids(lane_counts)
    lane_indices = expand_ranges(0, lane_counts)
    lanes = np.zeros((len(text_ids), _LANE), np.uint8)
    lanes[np.arange(_LANE) < (lengths[text_ids] - _LANE * lane_indices)[:, None]] = data
    lanes = np.ascontiguousarray(lanes.T)
    return np.array(
        [
            np.bincount(text_ids, model.phrases(lanes, lane_indices > 0), len(lengths))
            for model in automata
        ]
    )


def _build_automaton(sample: pa.Table) -> Columns:
    """Build a suffix automaton from the distinct excerpts, using the online algorithm of Blumer et al. (1985)."""
    excerpts = pc.unique(
        sample.sort_by("position")["text"].cast(pa.binary())
    ).to_pylist()
    text = _normalise_bytes(pa.array([b" ".join(excerpts)]))[0].tobytes()
    edges = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last = 0
    for byte in text:
        state, last = last, len(edges)
        edges.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = next_state = edges[state][byte]
        if max_lengths[next_state] > max_lengths[state] + 1:
            clone = len(edges)
            edges.append(dict(edges[next_state]))
            suffix_links.append(suffix_links[next_state])
            max_lengths.append(max_lengths[state] + 1)
            suffix_links[next_state] = suffix_links[last] = clone
            while state >= 0 and edges[state][byte] == next_state:
                edges[state][byte] = clone
                state = suffix_links[state]
    transitions = [
        (state, byte, target)
        for state, outgoing in enumerate(edges)
        for byte, target in outgoing.items()
    ]
    packed = np.array(transitions, _TRANSITION_DTYPE).tobytes()
    shuffled = np.array(random.Random(0).choices(text, k=_SHUFFLED_BYTES), np.uint8)
    rates = _count_phrases(
        shuffled, np.array([len(shuffled)]), [Automaton("", len(text), packed)]
    )[0] / len(shuffled)
    return {
        "lang": sample["lang"][:1],
        "sample_bytes": [len(text)],
        "transitions": [packed],
        "shuffled_rate": rates,
    }


def _predict(chunk: pa.Table, automata: Sequence[Automaton]) -> Columns:
    if not automata:
        return {"lang_pred": [UNDETERMINED] * len(chunk), "score": np.zeros(len(chunk))}
    data, lengths = _normalise_bytes(chunk["text"])
    phrase_counts = _count_phrases(data, lengths, automata)
    bits_per_phrase = np.array(
        [math.log2(automaton.sample_bytes + 256) for automaton in automata]
    )
    normalised = phrase_counts * (bits_per_phrase / bits_per_phrase.max())[:, None]
    best_indices = normalised.argmin(axis=0)
    baseline = np.array([automaton.shuffled_rate for automaton in automata])[
        best_indices
    ] * np.maximum(lengths, 1)
    # Exclude the first and last phrases: they are truncated by the text boundaries, so they carry no signal.
    saving_ratio = (
        1 - (phrase_counts[best_indices, np.arange(len(chunk))] - 2) / baseline
    )
    confidence = np.clip(saving_ratio / _CONFIDENT_SAVING_RATIO, 0, 1)
    contains_letter = chunk["legible"].to_numpy()
    labels = pa.array([*(automaton.lang for automaton in automata), UNDETERMINED])
    return {
        "lang_pred": labels.take(
            np.where(contains_letter, best_indices, len(automata))
        ),
        "score": contains_letter
        * confidence
        / np.exp(normalised.min(axis=0) - normalised).sum(axis=0),
    }
