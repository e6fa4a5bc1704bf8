"""Fitting word budgets: the taken documents make the best sum that exists."""

import random

import pytest

from shoplens.llm.mixing import fit_budget


def _best(lengths, counts, budget):
    reach = 1
    for n, c in zip(lengths, counts):
        for _ in range(c):
            reach |= reach << n
    return (reach & ((1 << (budget + 1)) - 1)).bit_length() - 1


@pytest.mark.parametrize("scale", [1, 10_000])
def test_few_lengths_make_the_best_sum(scale):
    take = fit_budget([3 * scale, 5 * scale], [3, 1], 9 * scale)
    assert 3 * take[0] + 5 * take[1] == 9
    take = fit_budget([3 * scale, 5 * scale], [1, 3], 9 * scale)
    assert 3 * take[0] + 5 * take[1] == 8


def test_long_documents_make_the_best_sum():
    rng = random.Random(2)
    for _ in range(60):
        lengths = rng.sample(range(5_000, 60_000), rng.choice([2, 4, 8]))
        counts = [rng.randint(1, 4) for _ in lengths]
        budget = rng.randrange(sum(n * c for n, c in zip(lengths, counts)))
        take = fit_budget(lengths, counts, budget)
        assert all(0 <= t <= c for t, c in zip(take, counts))
        assert sum(n * t for n, t in zip(lengths, take)) == _best(lengths, counts, budget)


def test_many_documents_meet_the_budget():
    rng = random.Random(3)
    lengths = [0, *range(2, 3_000, 2)]
    counts = [rng.randint(1, 5_000) for _ in lengths]
    budget = sum(n * c for n, c in zip(lengths, counts)) // 3 | 1
    assert sum(n * t for n, t in zip(lengths, fit_budget(lengths, counts, budget))) == budget - 1


def test_nothing_to_take():
    assert fit_budget([], [], 5) == []
    assert fit_budget([0], [4], 0) == [4]
    assert fit_budget([7, 0], [2, 1], 3)[0] == 0
