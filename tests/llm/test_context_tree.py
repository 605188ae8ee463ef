"""Memory of the context tree."""

from __future__ import annotations

import tracemalloc

import numpy as np

from ratewise.llm import context_tree


def test_one_decision_is_in_memory_at_a_time():
    # Made-up codes of eight bytes each.
    codes = np.unique(np.random.default_rng(3).integers(0, 1 << 63, 50_000, dtype=np.uint64))
    counts = np.ones(len(codes), np.int64)

    def peak(work) -> int:
        tracemalloc.start()
        kept = work()
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert kept
        return most

    single = peak(lambda: context_tree._nodes(7, codes, counts))
    assert peak(lambda: context_tree.roots(codes, counts)) < 2 * single


def test_branches_grow_in_slices(monkeypatch):
    # Made-up codes of eight letters each; half of those that are asked for are in the tree.
    letters = np.random.default_rng(4).integers(97, 123, (80_000, 8), dtype=np.uint8)
    asks = [np.unique(x.copy().view(np.uint64)) for x in np.split(letters, 2)]
    codes, counts = asks[0], np.arange(len(asks[0])) % 5 + 1

    def run(most: int) -> tuple[list[np.ndarray], int]:
        monkeypatch.setattr(context_tree, "SLICE", most)
        tracemalloc.start()
        found = context_tree.roots(codes, counts)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return context_tree.answer(codes, counts, context_tree.crown([found]), asks), peak

    (whole, most), (sliced, less) = run(1 << 20), run(4_000)
    for a, b in zip(whole, sliced, strict=True):
        assert np.abs(a - b).max() < 1e-6
    assert less < most / 2
