"""Detect benchmark contamination: documents containing exact or fuzzy matches of benchmark items.

Items are hash-partitioned into blocks of bounded size. Each block is indexed, broadcast and
matched in one scan of the documents (see `kernels.edit_matching`), whose text is never shuffled.
"""

import math
import re
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandloom.llm.corpus import (
    Columns,
    rows_to_columns,
    prepare_document_texts,
    map_slices,
    encode_utf8,
)
from brandloom.llm.kernels.edit_matching import PieceIndex
from brandloom.llm.kernels.words import DROP_PUNCTUATION, HashedWords, hash_words

ERROR_RATE = 0.2
MIN_WORDS = 8
BLOCK_BYTES = 16 << 20

_MATCH_COLUMNS = ("doc_id", "item_id", "item_words", "distance", "end_word")
# Latin-1, general, CJK and full-width punctuation.
_PUNCTUATION = re.compile(
    "[\u00a0-\u00bf\u2000-\u206f\u3000-\u303f\uff01-\uff0f\uff1a-\uff20]"
)
# Kana and Han, which are written without spaces between words.
_CJK_CHARACTER = re.compile("[\u3040-\u30ff\u3400-\u9fff]")


def _normalise_text(text: bytes) -> bytes:
    if text.isascii():
        return text
    normalised = _PUNCTUATION.sub(" ", text.decode(errors="replace").casefold())
    return _CJK_CHARACTER.sub(r" \g<0> ", normalised).encode()


def _tokenize(texts: Sequence[bytes]) -> HashedWords:
    return hash_words([_normalise_text(text) for text in texts], DROP_PUNCTUATION)


def _match_block(
    texts_df: DataFrame, items: pa.Table, error_rate: float, min_words: int
) -> DataFrame:
    hashes, lengths = _tokenize(items["text"].to_pylist())
    is_eligible = lengths >= min_words
    words = HashedWords(hashes[np.repeat(is_eligible, lengths)], lengths[is_eligible])
    max_edits = np.floor(np.round(words.lengths * error_rate, 9)).astype(np.int64)
    block = (
        tuple(PieceIndex.build(words, max_edits)),
        items["item_id"].filter(is_eligible).to_pylist(),
    )
    broadcast_block = texts_df.sparkSession.sparkContext.broadcast(
        (*block, words.lengths)
    )

    def match_batch(batch: pa.RecordBatch) -> Columns:
        index, item_ids, item_word_counts = broadcast_block.value
        doc_ids = batch["doc_id"].to_pylist()
        matches = PieceIndex(*index).matches(_tokenize(batch["text"].to_pylist()))
        match_rows = [
            (
                doc_ids[doc_idx],
                item_ids[item_idx],
                item_word_counts[item_idx],
                distance,
                end_word,
            )
            for doc_idx, item_idx, distance, end_word in matches
        ]
        return rows_to_columns(_MATCH_COLUMNS, match_rows)

    return map_slices(
        texts_df, match_batch, ", ".join(f"{name} long" for name in _MATCH_COLUMNS)
    )


def find_benchmark_items(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    error_rate: float = ERROR_RATE,
    min_words: int = MIN_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Match every document against every item in `benchmark_df` (item_id, text).

    An item of n words matches if some span of the document is within a word-level edit distance
    of floor(n * `error_rate`) insertions, deletions or substitutions. There are no false negatives.
    Case, punctuation and whitespace are ignored, and each Han or kana character counts as a word.

    Items with a null id are skipped, as are items with null text or fewer than `min_words` words,
    since such short texts match by chance. Items are deduplicated. Empty documents never match.

    Returns one row per document: doc_id, contaminated, and matches, a sorted array of (item_id,
    item_words, distance, end_word). end_word counts the words up to the end of the first best match.
    """
    if not 0 <= error_rate < 1 or min_words < 1:
        raise ValueError("expected 0 <= error_rate < 1 and min_words >= 1")
    texts_df = prepare_document_texts(docs_df)
    items_df = benchmark_df.select(
        F.col("item_id").cast("long"), encode_utf8("text").alias("text")
    )
    items_df = items_df.dropna().distinct()
    total_bytes = items_df.select(F.sum(F.length("text") + 8)).first()[0] or 1
    block_count = math.ceil(total_bytes / block_bytes)
    block_id_col = F.pmod(F.xxhash64("item_id", "text"), F.lit(block_count))
    blocks = (
        items_df.filter(block_id_col == block).toArrow() for block in range(block_count)
    )
    block_match_dfs = (
        _match_block(texts_df, block, error_rate, min_words) for block in blocks
    )
    matches_agg = F.array_sort(F.collect_list(F.struct(*_MATCH_COLUMNS[1:]))).alias(
        "matches"
    )
    matches_df = (
        reduce(DataFrame.union, block_match_dfs).groupBy("doc_id").agg(matches_agg)
    )
    doc_matches_df = texts_df.select("doc_id").join(matches_df, "doc_id", "left")
    return doc_matches_df.selectExpr(
        "doc_id",
        "matches IS NOT NULL AS contaminated",
        "coalesce(matches, array()) AS matches",
    )
