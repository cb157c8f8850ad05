"""Detect benchmark contamination in documents using only built-in Spark functions.

Texts are tokenized into lowercase words without punctuation; in scripts without spaces, each character is a word.
Each benchmark item is compared with every sliding window of the same word count in a document:

1. Skip windows that contain too few of the benchmark's 5-grams. A Bloom filter drops most non-matching n-grams
   map-side, so the corpus is not shuffled regardless of the benchmark's size.
2. Compute a SimHash over the shingles of each remaining window and each item. Shingles are weighted by length to
   down-weight those made of short, common words.
3. Generate candidate pairs of close fingerprints with Hamming blocking (see ``simhash``).
4. Verify candidates with the exact weighted Jaccard similarity of their shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.llm import columns, simhash
from casemart.operators.joins import broadcast_if_few, splittable_join
from casemart.operators.sieve import BloomFilter
from casemart.storage.workspace import ScratchSpace, materialize

_WORD_CHARACTER = r"\p{L}\p{M}\p{N}"
# Thai and Lao, Myanmar, Khmer, kana, and the Han Unicode blocks.
_UNSPACED_SCRIPTS = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
_TOKEN_PATTERN = (
    rf"[a-z[{_WORD_CHARACTER}&&[^{_UNSPACED_SCRIPTS}]]]+|[{_WORD_CHARACTER}]"
)
_DOCUMENT_KEY = ["doc_id", "text_hash"]
# Changing one word changes as many shingles as the shingle width. Requiring this many item words per word of
# shingle width keeps the similarity above 0.8 after such an edit.
_WORDS_PER_WIDTH = 13
# Documents are split into overlapping sections of at least this many words before the join with their windows.
_SECTION_WORDS = 128
# Prevents floating-point error from excluding a window that is exactly at the threshold.
_TOLERANCE = 1e-9


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) found in it.

    The output columns are ``doc_id``, ``text_hash``, ``item_id``, and the best window's ``similarity``,
    ``first_word`` and ``n_words``; ties go to the earliest window. Verbatim copies are always found, even for
    single-word items, so exclude items generic enough to appear in any text.

    An item shorter than a shingle is treated as one shingle. Other short items use narrower shingles, down to two
    words, so items of about 25 words or more still match with one word changed. In that case a window must also
    contain half of the item's ``shingle_words``-grams, which only excludes heavily reordered text.

    Documents and items that are null or have no words never match. A document shorter than an item is a single
    window, and long documents are not truncated. Null ids are treated as ordinary ids. Rows that share an id are
    distinguished by their text, and duplicate rows count once. Empty input returns no rows.
    """
    with ScratchSpace(docs.sparkSession, "leaks") as scratch:
        items = scratch.materialize(
            _prepare_benchmark_items(benchmark, shingle_words, threshold), "items"
        )
        window_starts = scratch.materialize(
            _find_candidate_windows(docs, items, shingle_words, scratch), "starts"
        )
        windows = _fetch_window_words(docs, window_starts, items).withColumn(
            "window", F.monotonically_increasing_id()
        )
        windows = scratch.materialize(windows, "windows")
        shingles = _shingles(_shingle_width(shingle_words))
        candidates = simhash.find_similar_pairs(
            simhash.fingerprints(
                windows.withColumn("shingles", shingles), ["window", "size"]
            ),
            simhash.fingerprints(items, ["item", "size"]),
            "size",
            scratch,
        )

        item_shingles = items.select(
            "item", "item_id", F.col("shingles").alias("wanted")
        )
        pairs = splittable_join(
            splittable_join(candidates, windows, "window"), item_shingles, "item"
        )
        pairs = pairs.withColumn("shingles", shingles)
        similarity = _shingle_weight(
            F.array_intersect("shingles", "wanted")
        ) / _shingle_weight(F.array_union("shingles", "wanted"))
        rank_key = F.struct(
            similarity.alias("similarity"),
            F.expr("-start AS early"),
            F.size("words").alias("n_words"),
        )
        best_matches = pairs.groupBy(*_DOCUMENT_KEY, "item_id").agg(
            F.max(rank_key).alias("best")
        )
        leaks = best_matches.where(F.col("best.similarity") >= threshold).selectExpr(
            *_DOCUMENT_KEY,
            "item_id",
            "best.similarity",
            "-best.early AS first_word",
            "best.n_words",
        )
        return materialize(leaks, "leaks")


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return a ``contaminated`` flag, the matched item count and the closest item for each row of ``docs``.

    Ties go to the smallest item id. Null and empty texts are never flagged, duplicate rows get the same result,
    and empty input returns no rows.
    """
    closest = F.min(
        F.struct((-F.col("similarity")).alias("distance"), "item_id")
    ).alias("closest")
    leak_summary = leaks.groupBy(*_DOCUMENT_KEY).agg(
        F.count("*").alias("n_items"), closest
    )
    doc_keys = docs.select(columns.doc_id(), columns.text_hash())
    return splittable_join(
        doc_keys, leak_summary, _DOCUMENT_KEY, "left", nulls_match=True
    ).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "closest.item_id",
        "coalesce(-closest.distance, 0) AS similarity",
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that have no match in ``leaks``, unchanged.

    Null and empty texts are kept, as are all duplicates of a clean row. Empty input returns no rows.
    """
    return _filter_by_document_key(docs, leaks, "left_anti")


def _filter_by_document_key(
    docs: DataFrame, filter_keys: DataFrame, how: str
) -> DataFrame:
    keyed_docs = docs.select(
        columns.doc_id(), columns.text_hash(), F.struct("*").alias("document")
    )
    keys = broadcast_if_few(filter_keys.select(*_DOCUMENT_KEY).distinct())
    return splittable_join(
        keyed_docs, keys, _DOCUMENT_KEY, how, nulls_match=True
    ).select("document.*")


def _tokenize() -> Column:
    return F.regexp_extract_all(
        F.lower(columns.text()), F.lit(_TOKEN_PATTERN), 0
    ).alias("words")


def _shingle_width(max_width: int) -> Column:
    """Return the shingle width in words for an item or window of ``size`` words."""
    scaled_width = f"least(greatest(size DIV {_WORDS_PER_WIDTH}, 2), {max_width})"
    return F.expr(f"int(if(size < {max_width}, size, {scaled_width}))")


def _shingles(width: Column) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    return F.array_distinct(
        F.transform(
            starts, lambda start: F.array_join(F.slice("words", start, width), " ")
        )
    )


def _shingle_weight(shingles: Column) -> Column:
    return F.length(F.array_join(shingles, ""))


def _prepare_benchmark_items(
    benchmark: DataFrame, max_width: int, threshold: float
) -> DataFrame:
    """Compute each item's ``size`` in words, ``shingles``, n-grams (``runs``) and minimum n-gram hits (``needs``)."""
    items = (
        benchmark.select("item_id", _tokenize())
        .distinct()
        .withColumn("size", F.size("words"))
        .where("size > 0")
    )
    items = items.withColumns(
        {
            "shingles": _shingles(_shingle_width(max_width)),
            "runs": _shingles(F.lit(max_width)),
        }
    )
    # When the n-grams are the shingles, their overlap ratio bounds the similarity, so there are no false negatives.
    min_overlap = F.when(_shingle_width(max_width) == max_width, threshold).otherwise(
        min(threshold, 0.5)
    )
    min_hits_expr = """aggregate(
        sort_array(transform(runs, run -> length(run)), false),
        struct(0 AS taken, least_weight AS missing),
        (so_far, weight) -> struct(
            so_far.taken + if(so_far.missing > 0, 1, 0) AS taken, so_far.missing - weight AS missing),
        so_far -> greatest(so_far.taken, 1))"""
    return items.withColumn(
        "least_weight", _shingle_weight(F.col("runs")) * (min_overlap - _TOLERANCE)
    ).selectExpr(
        "monotonically_increasing_id() AS item",
        "item_id",
        "size",
        "shingles",
        "runs",
        f"{min_hits_expr} AS needs",
    )


def _hash_ngrams(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Return the position (``place``) and ``hash`` of every n-gram of these widths, truncated at the text's end."""
    shifted = (
        F.slice("words", n + 1, F.size("words")).alias(f"w{n}")
        for n in range(max(widths))
    )
    hashes = [
        F.xxhash64(F.concat_ws(" ", *(f"run.w{n}" for n in range(width))))
        for width in widths
    ]
    return (
        docs.select(columns.doc_id(), columns.text_hash(), _tokenize())
        .select(
            *_DOCUMENT_KEY, F.posexplode(F.arrays_zip(*shifted)).alias("place", "run")
        )
        .select(
            *_DOCUMENT_KEY,
            "place",
            (F.explode(F.array(*hashes)) if hashes[1:] else hashes[0]).alias("hash"),
        )
    )


def _find_candidate_windows(
    docs: DataFrame, items: DataFrame, max_width: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the ``start`` and ``size`` of every window with enough n-grams from items of that size."""
    item_ngrams = items.select(F.explode("runs").alias("run"), "size", "needs")
    item_ngrams = item_ngrams.groupBy(F.xxhash64("run").alias("hash"), "size").agg(
        F.min("needs").alias("needs")
    )
    item_ngrams = scratch.materialize(item_ngrams, "runs")
    counts_by_width = dict(
        item_ngrams.groupBy(F.least("size", F.lit(max_width))).count().collect()
    )
    bloom_filter = BloomFilter.of(
        item_ngrams.select("hash"), sum(counts_by_width.values())
    )
    doc_ngrams = bloom_filter.sift(
        _hash_ngrams(docs, sorted(counts_by_width) or [max_width]), "hash"
    )
    hits = splittable_join(doc_ngrams, broadcast_if_few(item_ngrams), "hash").groupBy(
        *_DOCUMENT_KEY, "size"
    )
    hits = hits.agg(
        F.sort_array(F.collect_set("place")).alias("places"),
        F.min("needs").alias("needs"),
    )
    hits = hits.where("size(places) >= needs").withColumn(
        "span", F.expr(f"greatest(size - {max_width - 1}, 1)")
    )
    # A window whose first hit is at a given position must start after the previous hit and cover enough later hits.
    ranges_expr = """inline(transform(places, (place, i) -> struct(
        greatest(coalesce(get(places, i - 1) + 1, 0), coalesce(get(places, i + needs - 1) - span, place) + 1) AS low,
        place AS high)))"""
    start_ranges = hits.selectExpr(*_DOCUMENT_KEY, "size", ranges_expr).where(
        "low <= high"
    )
    return start_ranges.selectExpr(
        *_DOCUMENT_KEY, "size", "explode(sequence(low, high)) AS start"
    )


def _fetch_window_words(
    docs: DataFrame, window_starts: DataFrame, items: DataFrame
) -> DataFrame:
    """Fetch the ``words`` of each window that fits within its document or starts at its first word."""
    stride = max(_SECTION_WORDS, items.agg(F.max("size")).first()[0] or 0)
    sections_expr = f"""inline(transform(sequence(0, CAST(size(words) DIV {stride} AS INT)),
        section -> struct(section AS section, slice(words, section * {stride} + 1, {2 * stride}) AS nearby)))"""
    texts = _filter_by_document_key(
        docs.select(columns.doc_id(), columns.text()), window_starts, "left_semi"
    ).distinct()
    sections = texts.select("doc_id", columns.text_hash(), _tokenize()).selectExpr(
        *_DOCUMENT_KEY, sections_expr
    )
    keyed_starts = window_starts.withColumn(
        "section", F.expr(f"CAST(start DIV {stride} AS INT)")
    )
    windows = splittable_join(
        keyed_starts, sections, [*_DOCUMENT_KEY, "section"], nulls_match=True
    ).selectExpr(
        *_DOCUMENT_KEY,
        "size",
        "start",
        f"slice(nearby, start % {stride} + 1, size) AS words",
    )
    return windows.where("start = 0 OR size(words) = size")
