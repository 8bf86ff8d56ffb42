"""DartMinHash (Christiani, 2020): MinHash signatures of weighted sets in near-linear time.

Each element defines a (weight, rank) plane containing random points, called darts. A dart hits a
set if it falls within the element's weight, and each signature coordinate holds the lowest-ranked
hit that hashes to it. The probability that two sets match in a coordinate equals their weighted
Jaccard similarity.

Darts are generated on demand. The plane is split into regions of doubling width, and each region
into unit-area cells whose hashes seed their darts. Only cells below the rank limit are visited.
"""

import math

import numpy as np

from curbtime.llm.arrays import expand_counts, mix64, parent_indices

# CDF of the number of darts per cell: Poisson with mean 1.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(16)])


def _uniform(bits: np.ndarray) -> np.ndarray:
    return bits.astype(np.uint32) * 2.0**-32


def dart_signatures(
    elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return one row of ``num_hashes`` dart hashes per set, or zeros for an empty set.

    The elements of a set must be distinct 64-bit hashes. Weights must be positive, and ideally
    not much smaller than 1.
    """
    num_sets = len(offsets) - 1
    set_idx = parent_indices(offsets)
    total_weights = np.bincount(set_idx, weights, num_sets)

    # An element's regions span the weights 0 to 1, 1 to 2, 2 to 4 and so on.
    element_idx, level = expand_counts(
        1 + np.ceil(np.log2(np.maximum(weights, 1))).astype(np.int64)
    )
    region_start = (1 << level) >> 1
    width = np.maximum(region_start, 1)
    coverage = (weights[element_idx] - region_start) / width
    seed = mix64(mix64(elements[element_idx]) + level.astype(np.uint64))
    set_idx = set_idx[element_idx]

    signatures = np.zeros(num_sets * num_hashes, np.uint64)
    min_ranks = np.full(num_sets * num_hashes, np.inf)
    is_pending = total_weights > 0
    expected_hits = num_hashes * (math.log(num_hashes) + 2)
    while is_pending.any():
        active_regions = np.flatnonzero(is_pending[set_idx])
        # Rank limit, measured in cells, that gives each set ``expected_hits`` hits on average.
        max_height = expected_hits * width / total_weights[set_idx]
        parent_idx, row = expand_counts(
            np.ceil(max_height[active_regions]).astype(np.int64)
        )
        region = active_regions[parent_idx]
        cell_hash = mix64(seed[region] + row.view(np.uint64))

        parent_idx, dart_idx = expand_counts(
            _POISSON_CDF.searchsorted(_uniform(cell_hash))
        )
        dart = mix64(cell_hash[parent_idx] + dart_idx.view(np.uint64))
        region = region[parent_idx]
        height = row[parent_idx] + _uniform(dart)
        hits = np.flatnonzero(
            (height < max_height[region]) & (_uniform(dart >> 32) < coverage[region])
        )

        dart, region = dart[hits], region[hits]
        rank = height[hits] / width[region]
        slot = set_idx[region] * num_hashes + (
            _uniform(mix64(dart)) * num_hashes
        ).astype(np.int64)
        np.minimum.at(min_ranks, slot, rank)
        is_min = rank == min_ranks[slot]
        signatures[slot[is_min]] = dart[is_min]

        is_pending &= np.isinf(min_ranks).reshape(num_sets, num_hashes).any(axis=1)
        expected_hits *= 2
    return signatures.reshape(num_sets, num_hashes)
