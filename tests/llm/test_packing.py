"""The choice among several sequence lengths."""

import numpy as np
import pytest

from bailwatch.llm.packing import CAPACITIES, pack_lengths, sequence_cost


def cost(lengths, capacities):
    bins, offsets, final = pack_lengths(lengths, capacities)
    held = np.bincount(bins, lengths).astype(int)
    capacity = np.zeros(len(held), np.int64)
    capacity[bins] = final
    assert (held <= capacity).all() and held.sum() == sum(lengths)
    assert len({(b, o) for b, o in zip(bins, offsets)}) == len(lengths)
    return sequence_cost(capacity).sum(), capacity


@pytest.mark.parametrize("seed", range(5))
def test_mixed_lengths_cost_less_than_any_single_one(seed):
    draw = np.random.default_rng(seed)
    lengths = np.clip(draw.lognormal(5.5, 1.2, 1500), 1, 4096).astype(int).tolist()
    mixed, capacity = cost(lengths, CAPACITIES)
    assert set(capacity) == set(CAPACITIES)
    assert mixed < 0.9 * cost(lengths, (4096,))[0]
    short = [n for n in lengths if n <= 512]
    # where one length suits all pieces, the choice stays within a hundredth of it
    assert cost(short, CAPACITIES)[0] <= 1.01 * min(cost(short, (single,))[0] for single in CAPACITIES)


def test_a_longer_sequence_opens_where_the_shortest_would_stay_half_empty():
    assert np.mean(cost([520] * 300, CAPACITIES)[1] == 2048) > 0.9
