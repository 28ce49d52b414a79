"""Packing of lengths against the fewest sequences possible."""

from __future__ import annotations

import random
from collections import Counter

from shroud.llm.packing import pack_lengths


def fewest(lengths: list[int], capacity: int) -> int:
    """By the best order to fill one sequence after the other, over all subsets."""
    best = {0: (1, 0)}
    for chosen in range(1, 1 << len(lengths)):
        ends = []
        for i, n in enumerate(lengths):
            if chosen >> i & 1:
                bins, held = best[chosen ^ 1 << i]
                ends.append((bins, held + n) if held + n <= capacity else (bins + 1, n))
        best[chosen] = min(ends)
    return best[(1 << len(lengths)) - 1][0]


def test_no_packing_has_fewer_sequences():
    rng = random.Random(8)
    cases = [[26, 23, 21, 9, 8, 8, 8, 6, 6, 5]]
    cases += [[rng.choice([rng.randint(3, 28), 8, 11]) for _ in range(rng.randint(1, 11))] for _ in range(150)]
    for lengths in cases:
        packed = pack_lengths(Counter(lengths), 40)
        assert all(sum(f.lengths) <= 40 for f in packed)
        assert sorted(n for f in packed for n in f.lengths * f.repeats) == sorted(lengths)
        assert sum(f.repeats for f in packed) == fewest(lengths, 40), lengths


def test_many_short_documents_fill_sequences():
    assert sum(f.repeats for f in pack_lengths({1: 5000})) == 2
    packed = pack_lengths({1: 5000, 3: 2000, 4096: 3})
    assert sum(f.repeats for f in packed) == 3 + 3
    assert sum(f.lengths.count(1) * f.repeats for f in packed) == 5000
