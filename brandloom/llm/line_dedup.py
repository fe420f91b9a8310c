"""Remove boilerplate lines repeated across documents, such as menus, notices and signatures.

Distinct lines are hash-partitioned into shards. In each shard, a minimal perfect hash indexes
arrays of fingerprints and document frequencies (about ten bytes per line), which are probed with
each document's line digests. Individual lines are never shuffled or joined as text.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandloom.llm.corpus import Columns, map_slices, prepare_corpus, encode_utf8
from brandloom.llm.kernels.arrays import mix64, runs, to_binary_array, to_list_array
from brandloom.llm.kernels.perfect_hash import MAX_COUNT, CountTable
from brandloom.operators.joins import broadcast_limit, estimated_bytes
from brandloom.sources.scratch import materialize, staged

LINES_PER_SHARD = 1 << 18

_PROBE_DTYPE = np.dtype(
    [("digest", np.uint64, 2), ("doc_id", np.int64), ("line", np.int32)]
)
_PROBE_SLICE_BYTES = 8 << 20
_REWRITTEN_SCHEMA = "struct<text: binary, n_dropped: long>"


def _hash_lines(text: bytes, min_chars: int) -> dict[int, bytes]:
    """Map line numbers to digests of the normalized lines, skipping those under `min_chars`."""
    keys = (line.strip() for line in text.lower().split(b"\n"))
    return {
        line_number: xxhash.xxh3_128_digest(key)
        for line_number, key in enumerate(keys)
        if len(key) >= 4 * min_chars or len(key.decode(errors="replace")) >= min_chars
    }


def _digests_to_array(digests: Sequence[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)


def _build_probes(doc_ids: np.ndarray, texts: pa.Array, min_chars: int) -> np.ndarray:
    digests_per_doc = [_hash_lines(text, min_chars) for text in texts.to_pylist()]
    probes = np.empty(sum(map(len, digests_per_doc)), _PROBE_DTYPE)
    probes["digest"] = _digests_to_array(
        [digest for digests in digests_per_doc for digest in digests.values()]
    )
    probes["doc_id"] = np.repeat(doc_ids, [len(digests) for digests in digests_per_doc])
    probes["line"] = [
        line_number for digests in digests_per_doc for line_number in digests
    ]
    return probes


def _assign_shards(probes: np.ndarray, shard_count: int) -> np.ndarray:
    return probes["digest"][:, 1].astype(np.int64) % shard_count


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), encode_utf8("text").alias("text"))


def _count_document_frequencies(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return each distinct line digest, split into `low` and `high`, and its document frequency."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        counts = Counter()
        for text in batch["text"].to_pylist():
            counts.update(set(_hash_lines(text, min_chars).values()))
        low, high = _digests_to_array(list(counts)).view(np.int64).T
        return {"low": low, "high": high, "documents": list(counts.values())}

    partial_counts = map_slices(
        _select_texts(docs), count_batch, "low long, high long, documents long"
    )
    return partial_counts.groupBy("low", "high").agg(
        F.sum("documents").alias("documents")
    )


def _build_shard(key: tuple, lines: pa.Table) -> pa.Table:
    digests = np.column_stack([lines["low"].to_numpy(), lines["high"].to_numpy()])
    counts = lines["documents"].to_numpy()
    table_bytes = CountTable.build(digests.view(np.uint64), counts).to_bytes()
    return pa.table(
        {"shard": [key[0].as_py()], "probes": [counts.sum()], "arrays": [table_bytes]}
    )


@dataclass(frozen=True)
class LineIndex:
    """Sharded index of each line's document frequency. `shards` has one row per non-empty shard."""

    shards: DataFrame
    shard_count: int
    lines_per_shard: int
    min_chars: int

    @classmethod
    def build(
        cls, docs: DataFrame, min_chars: int, indexed_from: int, lines_per_shard: int
    ) -> LineIndex:
        """Index lines found in at least `indexed_from` documents. Expects `prepare_corpus` output."""
        counts = _count_document_frequencies(docs, min_chars).filter(
            F.col("documents") >= indexed_from
        )
        with staged(counts) as lines:
            shard_count = max(1, math.ceil(lines.count() / lines_per_shard))
            grouped = lines.withColumn(
                "shard", F.pmod("high", F.lit(shard_count))
            ).groupBy("shard")
            shards = grouped.applyInArrow(
                _build_shard, "shard long, probes long, arrays binary"
            )
            return cls(materialize(shards), shard_count, lines_per_shard, min_chars)

    def drop_lines(self, docs: DataFrame, min_documents: int) -> DataFrame:
        """Add a `rewritten` struct with lines found in at least `min_documents` documents removed.

        The struct holds the filtered `text` (null if no lines were removed) and `n_dropped`.

        The index is broadcast if it fits within the session's broadcast threshold. Otherwise,
        probes are shuffled to the index shards and the hits are joined back to the documents.
        """
        if estimated_bytes(self.shards) <= broadcast_limit(docs.sparkSession):
            rewrite = self._rewrite_in_place(min_documents)
            columns = [encode_utf8("text")]
        else:
            hits = self._probe_at_shards(_select_texts(docs), min_documents)
            marked = hits.groupBy("doc_id").agg(F.collect_list("line").alias("marked"))
            docs = docs.join(marked, "doc_id", "left")
            rewrite = _drop_marked_lines
            columns = [encode_utf8("text"), "marked"]
        # Mark the UDF nondeterministic so Spark doesn't duplicate it into a downstream filter. Each
        # call in a task needs its own Python worker, which the executor then keeps alive.
        rewrite_udf = F.arrow_udf(rewrite, _REWRITTEN_SCHEMA).asNondeterministic()
        return docs.withColumn("rewritten", rewrite_udf(*columns))

    def _rewrite_in_place(self, min_documents: int) -> Callable[[pa.Array], pa.Array]:
        shard_count = self.shard_count
        min_chars = self.min_chars
        tables = {
            row["shard"]: tuple(CountTable.from_bytes(row["arrays"]))
            for row in self.shards.toArrow().to_pylist()
        }
        broadcast_tables = self.shards.sparkSession.sparkContext.broadcast(tables)

        def rewrite(texts: pa.Array) -> pa.Array:
            probes = _build_probes(np.arange(len(texts)), texts, min_chars)
            shard_ids = _assign_shards(probes, shard_count)
            counts = np.zeros(len(probes), np.int64)
            for shard_id, table in broadcast_tables.value.items():
                in_shard = shard_ids == shard_id
                counts[in_shard] = CountTable(*table).look_up(
                    probes["digest"][in_shard]
                )
            hits = probes[counts >= min_documents]
            lengths = np.bincount(hits["doc_id"], minlength=len(texts))
            return _drop_marked_lines(
                texts, to_list_array(hits["line"].copy(), lengths)
            )

        return rewrite

    def _probe_at_shards(self, texts: DataFrame, min_documents: int) -> DataFrame:
        shard_count = self.shard_count
        min_chars = self.min_chars
        # Mitigate skew from very common lines: replicate hot shards and salt probes across replicas.
        required_replicas = F.ceil(F.col("probes") / (2 * self.lines_per_shard))
        shards = self.shards.withColumn("copies", required_replicas)
        replica_counts = np.ones(shard_count, np.uint64)
        for row in shards.filter("copies > 1").select("shard", "copies").collect():
            replica_counts[row.shard] = row.copies

        def partition_probes(batch: pa.RecordBatch) -> Columns:
            probes = _build_probes(batch["doc_id"].to_numpy(), batch["text"], min_chars)
            shard_ids = _assign_shards(probes, shard_count)
            salts = (
                mix64(probes["doc_id"].astype(np.uint64)) % replica_counts[shard_ids]
            ).view(np.int64)
            order = np.lexsort([salts, shard_ids])
            starts, _ = runs(shard_ids[order], salts[order])
            offsets = np.append(starts, len(order)) * _PROBE_DTYPE.itemsize
            packed_probes = to_binary_array(probes[order].tobytes(), offsets)
            return {
                "shard": shard_ids[order[starts]],
                "copy": salts[order[starts]],
                "packet": packed_probes,
            }

        def probe_shard(packed_probes: pa.Table, shard: pa.Table) -> pa.Table:
            probes = np.frombuffer(
                b"".join(packed_probes["packet"].to_pylist()), _PROBE_DTYPE
            )
            hits = probes[:0]
            for table_bytes in shard["arrays"].to_pylist():
                counts = CountTable.from_bytes(table_bytes).look_up(probes["digest"])
                hits = probes[counts >= min_documents]
            return pa.table(
                {"doc_id": hits["doc_id"].copy(), "line": hits["line"].copy()}
            )

        schema = "shard long, copy long, packet binary"
        grouped_probes = map_slices(
            texts, partition_probes, schema, _PROBE_SLICE_BYTES
        ).groupBy("shard", "copy")
        replicas = shards.selectExpr(
            "shard", "explode(sequence(0L, copies - 1)) AS copy", "arrays"
        )
        cogrouped = grouped_probes.cogroup(replicas.groupBy("shard", "copy"))
        return cogrouped.applyInArrow(probe_shard, "doc_id long, line int")


def _drop_marked_lines(texts: pa.Array, marked: pa.Array) -> pa.Array:
    def remove_lines(text: bytes, indices: set[int]) -> bytes:
        return b"\n".join(
            line for i, line in enumerate(text.split(b"\n")) if i not in indices
        )

    pairs = zip(texts, marked.to_pylist())
    rewritten = [
        remove_lines(text.as_py(), set(indices)) if indices else None
        for text, indices in pairs
    ]
    num_dropped = marked.value_lengths().fill_null(0).cast(pa.int64())
    return pa.StructArray.from_arrays(
        [pa.array(rewritten, pa.binary()), num_dropped], ["text", "n_dropped"]
    )


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_chars: int = 1,
    indexed_from: int = 1,
    lines_per_shard: int = LINES_PER_SHARD,
) -> DataFrame:
    """Remove every line whose deduplication key occurs in at least `min_documents` documents.

    Texts are split on line feeds. A line's key is the line with leading and trailing ASCII
    whitespace stripped and A-Z lowercased; keys shorter than `min_chars` code points are never
    dropped. A key counts once per document, and duplicate documents count separately. A null or
    empty text counts as one empty line and is left unchanged. If all of a document's lines are
    removed, its text becomes empty.

    Lines found in fewer than `indexed_from` documents are excluded from the index. Raising it, up
    to `min_documents`, gives the same result with a smaller index, which can be broadcast for much
    larger corpora.

    Returns the input columns with `text` rewritten, plus `n_lines` (the original line count) and
    `n_dropped`. Existing columns with these two names are overwritten.
    """
    if not 1 <= indexed_from <= min_documents <= MAX_COUNT:
        raise ValueError(f"expected 1 <= indexed_from <= min_documents <= {MAX_COUNT}")
    passthrough_cols = [
        name for name in docs.columns if name not in ("text", "n_lines", "n_dropped")
    ]
    passthrough_struct = F.struct(
        *(docs[docs.columns.index(name)] for name in passthrough_cols)
    ).alias("others")
    prepared_docs = prepare_corpus(docs.select("doc_id", "text", passthrough_struct))
    index = LineIndex.build(prepared_docs, min_chars, indexed_from, lines_per_shard)
    newline_count = F.regexp_count(F.coalesce("text", F.lit("")), F.lit("\n"))
    return index.drop_lines(prepared_docs, min_documents).select(
        "others.*",
        F.coalesce(F.col("rewritten.text").cast("string"), "text").alias("text"),
        (newline_count.cast("long") + 1).alias("n_lines"),
        F.coalesce("rewritten.n_dropped", F.lit(0)).alias("n_dropped"),
    )
