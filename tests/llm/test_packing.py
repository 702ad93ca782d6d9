import math
import random
from functools import cache
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from tacholab.llm.packing import (
    DEFAULT_COSTS,
    pack_best_fit,
    select_cheapest_capacities,
    pack_sequences,
    sequence_costs,
)
from tacholab.llm.sequences import fill_sequences
from tests.llm.brute_force import assert_valid_packing
from tests.llm.corpus import make_edge_case_rows, table, to_sorted_tuples, split_words


def test_best_fit_uses_tightest_bin_and_opens_cheapest_capacity():
    assert pack_best_fit([7, 4, 4, 2], {10: 1.0}) == (
        [0, 1, 1, 1],
        [0, 0, 4, 8],
        [7, 10],
    )
    assert pack_best_fit([5, 5, 5, 5], {10: 1.0, 20: 1.5})[2] == [20]
    assert pack_best_fit([5, 5, 5, 5], {10: 1.0, 20: 2.5})[2] == [10, 10]


def compute_packing_cost(lengths, costs):
    return sum(
        map(
            costs.get,
            select_cheapest_capacities(
                pack_best_fit(sorted(lengths, reverse=True), costs)[2], costs
            ),
        )
    )


@pytest.mark.parametrize(
    "limits",
    [(2100, 2700), (2700, 2700), (1100, 1300), (1, 8192), (4100, 4200), (0, 600)],
)
def test_mixed_capacities_never_cost_more_than_a_single_capacity(limits):
    rng = random.Random(20)
    for n_pieces in (1, 7, 300, 4096):
        lengths = [rng.randint(*limits) for _ in range(n_pieces)]
        single_capacity_costs = (
            compute_packing_cost(lengths, {capacity: cost})
            for capacity, cost in DEFAULT_COSTS.items()
            if capacity >= max(lengths)
        )
        assert compute_packing_cost(lengths, DEFAULT_COSTS) <= min(
            single_capacity_costs
        )


def test_best_fit_selects_capacities_that_avoid_padding():
    assert (
        sorted(pack_best_fit([7] * 30 + [5] * 30, {7: 7.0, 10: 10.0, 13: 13.0})[2])
        == [7] * 30 + [10] * 15
    )


def test_packing_cost_is_near_optimal_on_small_inputs():
    rng = random.Random(21)
    costs = sequence_costs((16, 24, 40), overhead=2, attention_span=256)
    ratios = []

    @cache
    def compute_optimal_cost(lengths, last_bin_load=0):
        last_bin_cost = min(
            (cost for capacity, cost in costs.items() if capacity >= last_bin_load),
            default=math.inf,
        )
        if not lengths or last_bin_cost == math.inf:
            return last_bin_cost
        same_bin_costs = (
            compute_optimal_cost(lengths[:n] + lengths[n + 1 :], last_bin_load + length)
            for n, length in enumerate(lengths)
        )
        return min(
            *same_bin_costs,
            last_bin_cost + compute_optimal_cost(lengths) if last_bin_load else math.inf
        )

    for _ in range(200):
        lengths = tuple(rng.randint(1, 30) for _ in range(rng.randint(1, 8)))
        ratios.append(
            compute_packing_cost(lengths, costs) / compute_optimal_cost(lengths)
        )
    assert min(ratios) > 1 - 1e-9 and fmean(ratios) < 1.02 and max(ratios) < 1.2


def test_packing_has_high_utilization_and_is_deterministic(spark):
    rng = random.Random(16)
    rows = (
        [(n, "w " * int(rng.lognormvariate(3.5, 1))) for n in range(1500)]
        + [(7, "w " * 64)] * 300
        + make_edge_case_rows()
    )
    costs = sequence_costs((64, 128, 256), overhead=16, attention_span=1024)
    first, second = (
        pack_sequences(table(spark, input_rows), costs, pieces_per_group=500).collect()
        for input_rows in (rows, rows[::-1])
    )
    assert (
        assert_valid_packing(
            first, [(doc_id, len(split_words(text))) for doc_id, text in rows], costs
        )
        > 0.98
    )
    assert to_sorted_tuples(first) == to_sorted_tuples(second)


def test_packing_supports_custom_size_column(spark):
    pieces = pack_sequences(
        table(spark, [(1, "abcde"), (2, None), (3, "abc")]),
        {4: 1.0},
        size=F.length("text"),
    )
    assert assert_valid_packing(pieces.collect(), [(1, 5), (2, 0), (3, 3)], [4]) == 1


def test_sequences_are_filled_with_words_from_packed_pieces(spark):
    documents = table(spark, [(1, "a b c d e"), (2, None), (None, "x y z")])
    sequences = fill_sequences(documents, pack_sequences(documents, {4: 1.0})).drop(
        "sequence_id"
    )
    assert to_sorted_tuples(sequences) == [
        (4, list("abcd"), [1, 2], [0, 4]),
        (4, list("xyze"), [None, 1], [0, 3]),
    ]
