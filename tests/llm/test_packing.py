"""Tests for tokenization, chunking and sequence packing."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from brandloom.llm.packing import assemble_sequences, pack_sequences, tokenize_and_chunk
from brandloom.llm.packing_plan import plan_runs
from tests.helpers import group_rows
from tests.llm import brute_force
from tests.llm.corpora import index_by_id, odd_texts


def test_documents_can_be_reconstructed_from_packed_sequences(odd_docs, tokenizer_file):
    packed = pack_sequences(
        tokenize_and_chunk(odd_docs, tokenizer_file, end_id=2, capacity=256), 256
    )
    chunks = packed.collect()
    sequences = index_by_id(assemble_sequences(packed), "sequence_id")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    chunks_by_doc = group_rows(sorted(chunks), "doc_id")
    assert chunks_by_doc.keys() == odd_texts().keys()
    for doc_id, doc_chunks in chunks_by_doc.items():
        ids = []
        for chunk_idx, chunk in enumerate(doc_chunks):
            assert (chunk.piece, chunk.start) == (chunk_idx, len(ids))
            assert chunk_idx == 0 or chunk.length == 256
            sequence = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")
            ids += sequence[chunk.offset : chunk.offset + chunk.length].tolist()
        assert ids == [
            *tokenizer.encode(odd_texts()[doc_id], add_special_tokens=False).ids,
            2,
        ]
    sequence_lengths = sorted(len(sequence.ids) // 4 for sequence in sequences.values())
    assert sequence_lengths == brute_force.sequence_fills(
        [chunk.length for chunk in chunks], 256
    )


def test_plan_stays_small_for_large_corpus():
    histogram = {length: 10**12 // length for length in range(1, 1025)}
    runs = plan_runs(histogram, 1024)
    assert len(runs) < 20_000 and sum(run.pieces for run in runs) == sum(
        histogram.values()
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_lengths(length):
    with pytest.raises(ValueError):
        plan_runs({length: 1, 5: 1}, 10)
