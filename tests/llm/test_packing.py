"""Packing places every token once, in few sequences."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from rows import no_documents, odd_documents
from tokenizers import Tokenizer

from voltaic.llm import packing


def test_pieces_equal_the_tokenizer_and_fill_sequences_without_gaps(spark):
    docs = odd_documents(spark)
    got = packing.packed(packing.pieces_of(docs)).toPandas()
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = []
    for row in docs.collect():
        ids = np.array([*known.encode(row.text or "", add_special_tokens=False).ids, 2], "<u4")
        first = len(ids) % 1024 or 1024
        edges = [0, *range(first, len(ids) + 1, 1024)]
        want += [(str(row.doc_id), k, i, j - i, zlib.crc32(ids[i:j].tobytes())) for k, (i, j) in enumerate(zip(edges, edges[1:]))]
    ids = ["None" if x != x else str(int(x)) for x in got.doc_id.astype(float)]
    assert sorted(zip(ids, got.piece, got.start, got.length, got.ids_crc32)) == sorted(want)
    for _, own in got.sort_values("offset").groupby("sequence_id"):
        assert list(own.offset) == [0, *np.cumsum(own.length)[:-1]] and own.length.sum() <= 1024


def test_no_documents_need_no_sequence(spark):
    assert packing.packed(packing.pieces_of(no_documents(spark))).count() == 0


@pytest.mark.parametrize("low, high, count, most", [(1, 1024, 20_000, 1.005), (1, 300, 5_000, 1.005), (1024, 1025, 50, 1.0)])
def test_plan_is_close_to_the_volume_bound(low, high, count, most):
    lengths = np.random.default_rng(3).integers(low, high, count)
    counts = np.bincount(lengths, minlength=1025)
    used = packing.solve(counts, 1024)
    assert (sum(f * n for f, n in used) == counts).all()
    assert all(f @ np.arange(1025) <= 1024 for f, _ in used)
    assert sum(n for _, n in used) <= np.ceil(lengths.sum() / 1024 * most) + 1


def test_two_halves_share_a_sequence():
    counts = np.bincount([600] * 50 + [424] * 50, minlength=1025)
    assert sum(n for _, n in packing.solve(counts, 1024)) == 50


def best_fit(lengths: np.ndarray, room: int) -> int:
    """Sequences that longest-first best fit needs."""
    with_room = np.zeros(room + 1, np.int64)  # sequences by the room they have left
    for length in np.sort(lengths)[::-1]:
        fits = np.flatnonzero(with_room[length:])
        free = length + fits[0] if len(fits) else room
        with_room[free] -= len(fits) > 0
        with_room[free - length] += 1
    return int(with_room.sum())


@pytest.mark.parametrize("low, high, count", [(1, 1024, 20_000), (200, 700, 3_000), (100, 900, 60), (1, 1024, 1_000)])
def test_program_needs_no_more_sequences_than_best_fit(low, high, count):
    lengths = np.random.default_rng(11).integers(low, high, count)
    used = packing.solve(np.bincount(lengths, minlength=1025), 1024)
    assert sum(n for _, n in used) <= best_fit(lengths, 1024)


def test_prices_prove_a_bound_that_no_packing_beats():
    counts = np.bincount([600] * 50 + [500] * 10, minlength=1025)  # two of 600 never share a sequence
    worth = packing.prices(counts, 1024, 8)
    value, _ = packing.knapsack(worth, 1024)
    bound = worth @ counts / value[1024]
    assert counts @ np.arange(1025) / 1024 < bound <= sum(n for _, n in packing.solve(counts, 1024))
