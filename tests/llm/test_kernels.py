"""Tests for the array kernels against brute-force implementations, without Spark."""

import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from brandloom.llm.corpus import iter_text_slices
from brandloom.llm.kernels import maxent
from brandloom.llm.kernels.deep_shallow import compute_suffix_ranks
from brandloom.llm.kernels.edit_matching import PieceIndex, substring_edit_distance
from brandloom.llm.kernels.minimizers import split_into_segments
from brandloom.llm.kernels.perfect_hash import MAX_COUNT, CountTable
from brandloom.llm.kernels.pruned_graph import NO_NODE, GraphSettings, robust_prune
from brandloom.llm.kernels.similarity import jaccard, minhash_signatures
from brandloom.llm.kernels.token_ids import TokenEncoder
from brandloom.llm.kernels.words import HashedWords, hash_words, shingle_sets
from brandloom.llm.packing_plan import plan_runs
from tests.llm import brute_force
from tests.llm.corpora import replace_words, odd_texts, generate_text

property_settings = settings(
    max_examples=100, deadline=None, database=None, derandomize=True
)
symbol_lists = st.lists(st.integers(0, 3), max_size=80)
# Sample from only a few distinct fragments to produce long repeated substrings.
repetitive_bytes = st.lists(
    st.sampled_from([b"a", b"\xff\0", b"ab" * 9, bytes(30)]), max_size=25
).map(b"".join)


def as_words(sequences) -> HashedWords:
    flat = np.array(
        [symbol for sequence in sequences for symbol in sequence], np.uint64
    )
    return HashedWords(
        flat, np.array([len(sequence) for sequence in sequences], np.int64)
    )


@property_settings
@given(st.lists(st.text("aAéÉ\0 \t\n\x1c", max_size=40), max_size=6))
def test_word_hashes_match_only_for_equal_words(texts):
    texts = [*texts, "x" * 8, "x" * 16, "x" * 17, "x" * 8 + "y" * 8, "y" * 8 + "x" * 8]
    hashes, lengths = hash_words([text.encode() for text in texts])
    word_lists = [brute_force.ascii_words(text) for text in texts]
    all_words = [word for words in word_lists for word in words]
    assert lengths.tolist() == [len(words) for words in word_lists]
    assert len(set(all_words)) == len(set(hashes)) == len(set(zip(all_words, hashes)))


def test_slices_are_independent_of_batch_size_and_preserve_groups():
    table = pa.table(
        {"group": np.arange(100) // 7, "text": [b"x" * n for n in range(100)]}
    )
    slices = [
        [
            chunk["group"].to_pylist()
            for chunk in iter_text_slices(table.to_batches(batch_size), 500, "group")
        ]
        for batch_size in (1, 9, 100)
    ]
    assert slices[0] == slices[1] == slices[2] and len(slices[0]) > 5
    assert (
        sum(map(len, slices[0])) == 100
        and sum(len(set(groups)) for groups in slices[0]) == 15
    )


@pytest.mark.parametrize("count", [1, 2, 63, 20_000])
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(count):
    digests = np.random.default_rng(count).integers(0, 2**64, (2 * count, 2), np.uint64)
    stored_digests = digests[:count]
    counts = np.arange(count) * 5 + 1
    table = CountTable.from_bytes(CountTable.build(stored_digests, counts).to_bytes())
    assert sorted(table.slots(stored_digests)) == list(range(count))
    assert table.look_up(digests).tolist() == [
        *np.minimum(counts, MAX_COUNT),
        *[0] * count,
    ]
    assert table.bits.nbytes * 8 < 4 * count + 256


@property_settings
@given(symbol_lists.filter(len), symbol_lists)
def test_bit_parallel_edit_distance_matches_brute_force(pattern, text):
    assert substring_edit_distance(pattern, text) == brute_force.min_edit_distance(
        pattern, text
    )


@property_settings
@given(
    st.lists(symbol_lists.filter(len), max_size=3), st.lists(symbol_lists, max_size=3)
)
def test_piece_index_finds_all_matches_within_max_edit_distance(items, texts):
    max_edits = np.array([len(item) // 3 for item in items], np.int64)
    expected = [
        (text_idx, item_idx, *best_match)
        for text_idx in range(len(texts))
        for item_idx in range(len(items))
        if (
            best_match := brute_force.min_edit_distance(
                items[item_idx], texts[text_idx]
            )
        )[0]
        <= max_edits[item_idx]
    ]
    assert (
        list(PieceIndex.build(as_words(items), max_edits).matches(as_words(texts)))
        == expected
    )


@property_settings
@given(repetitive_bytes.filter(len), st.integers(1, 70))
def test_suffix_rank_equals_number_of_smaller_suffixes(data, length):
    length = min(length, len(data))
    suffixes = [
        data[offset : offset + length] for offset in range(len(data) - length + 1)
    ]
    keys = [(offset // 150, suffix) for offset, suffix in enumerate(suffixes)]
    starts = np.arange(len(suffixes))
    ranks = compute_suffix_ranks(data, starts, np.bincount(starts // 150), length)
    assert ranks.tolist() == list(map(sorted(keys).index, keys))


def test_segments_span_many_windows_in_plain_and_periodic_text():
    for text in (generate_text(5000, "plain").encode(), b"abc" * 5000):
        assert split_into_segments([text], 400, 100).windows.mean() > 120


@property_settings
@given(st.lists(repetitive_bytes, max_size=4), st.integers(1, 40), st.integers(1, 40))
def test_segments_cover_each_window_once_and_equal_windows_share_bucket(
    texts, window, anchor
):
    positions, buckets = [], defaultdict(set)
    for text_idx, start, num_windows, bucket in zip(
        *split_into_segments(texts, window, min(anchor, window))
    ):
        for offset in range(start, start + num_windows):
            positions.append((text_idx, offset))
            buckets[texts[text_idx][offset : offset + window]].add(bucket)
    assert positions == [
        (n, offset)
        for n, text in enumerate(texts)
        for offset in range(len(text) - window + 1)
    ]
    assert all(len(bucket_ids) == 1 for bucket_ids in buckets.values())


def test_jaccard_is_exact_and_minhash_approximates_it():
    base = generate_text(6000, "base")
    texts = [
        replace_words(base, range(0, 6000, step), step) for step in (20, 50, 6000)
    ] + ["two words"]
    shingles = shingle_sets([text.encode() for text in texts], 5)
    exact = np.array(
        [[len({*a} & {*b}) / len({*a} | {*b}) for b in shingles] for a in shingles]
    )
    assert (jaccard(shingles, None) == exact - np.eye(4)).all()
    assert (jaccard(shingles[:1], shingles[1:]) == exact[:1, 1:]).all()
    signatures = minhash_signatures(shingles, 4000)
    assert np.abs((signatures[:, None] == signatures).mean(axis=2) - exact).max() < 0.03


@property_settings
@given(st.lists(st.integers(1, 30), max_size=120))
def test_packing_plan_matches_sequential_packing(lengths):
    sequence_lengths, chunk_lengths = Counter(), {}
    for run in plan_runs(Counter(lengths), 30):
        for chunk_idx in range(run.pieces):
            sequence, slot = divmod(chunk_idx, run.per_sequence)
            assert (
                sequence_lengths[run.first_sequence + sequence]
                == run.first_offset + slot * run.length
            )
            sequence_lengths[run.first_sequence + sequence] += run.length
            chunk_lengths[run.first_piece + chunk_idx] = run.length
    assert chunk_lengths == dict(enumerate(sorted(lengths)))
    assert sorted(sequence_lengths.values()) == brute_force.sequence_fills(lengths, 30)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_full_text_tokenization(tokenizer_file, name):
    tokenizer_json = Path(tokenizer_file).with_name(name).read_text("utf-8")
    rng = random.Random(1)
    fragments = [*"   \n\n\t\xa0 　\x85\x1cé’あ1.", "'s", "the"]
    texts = [
        *odd_texts().values(),
        *("".join(rng.choices(fragments, k=n % 40)) for n in range(900)),
    ]
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    encoder = TokenEncoder(tokenizer_json)
    for batch in (texts, ["", ""]):
        actual = [
            tokens.tolist()
            for ids, counts in encoder.encode(pa.array(batch, pa.binary()))
            for tokens in np.split(ids, np.cumsum(counts)[:-1])
        ]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]


@pytest.mark.parametrize("vocabulary", [1, 2, 16, 17, 700])
def test_class_factored_probabilities_sum_to_one(vocabulary):
    rng = np.random.default_rng(0)
    masses = rng.zipf(1.5, vocabulary)
    weights = rng.normal(size=(len(maxent.TEMPLATES), 64, maxent.WIDTH)).astype(
        np.float32
    )
    tokens = as_words([[7, 8, 9, 100 + word_id] for word_id in range(vocabulary)])
    word_ids = np.repeat(np.arange(vocabulary), 4)
    log_ratios = maxent.compute_context_log_ratios(
        weights, maxent.WordClasses.from_masses(masses), tokens, word_ids
    )
    assert 10 ** log_ratios[3::4] @ masses / masses.sum() == pytest.approx(1, abs=1e-5)


@pytest.mark.parametrize(
    ("relaxation", "kept"), [(1.0, [1, 4, NO_NODE]), (1.2, [1, 4, 3])]
)
def test_pruning_keeps_diverse_neighbours_and_relaxation_allows_long_edges(
    relaxation, kept
):
    points = np.array([[0, 0], [1, 0], [2, 0], [10, 0], [0, -3]], np.float32)
    graph_settings = GraphSettings(degree=3, relaxation=relaxation)
    neighbours = robust_prune(
        points, np.array([0]), np.array([[3, 2, NO_NODE, 4, 1]]), graph_settings
    )
    assert neighbours.tolist() == [kept]
