"""Test batch near-duplicate search over stored fingerprints against a brute-force reference."""

import random

import pytest

from fieldlake.llm.fingerprints import BITS, search_near_duplicates
from tests.helpers import collect_rows
from tests.llm.corpus import add_conflicting_columns


def table(spark, values):
    df = spark.createDataFrame([(value,) for value in values], "fingerprint bigint")
    return add_conflicting_columns(df, "other", "mask", "prefix", "distance")


def flipped(value, bit_positions):
    unsigned = value % 2**BITS ^ sum(1 << bit for bit in bit_positions)
    return int.from_bytes(unsigned.to_bytes(BITS // 8), signed=True)


@pytest.mark.parametrize(("radius", "blocks", "max_bucket"), [(3, 6, 256), (1, 2, 16)])
def test_finds_all_stored_fingerprints_within_radius(spark, radius, blocks, max_bucket):
    rng = random.Random(radius)
    centres = [0, -1, *(rng.randrange(-(2**63), 2**63) for _ in range(3))]

    def sample_near_centres(count):
        flips = (rng.sample(range(BITS), rng.randint(0, 4)) for _ in range(count))
        return [flipped(rng.choice(centres), bit_positions) for bit_positions in flips]

    queries = sample_near_centres(60)
    stored = sample_near_centres(400)
    pairs = {(q, s, ((q ^ s) % 2**BITS).bit_count()) for q in queries for s in stored}
    expected = sorted(pair for pair in pairs if pair[2] <= radius)
    input_dfs = table(spark, [*queries, None]), table(spark, [*stored, None])
    assert (
        collect_rows(search_near_duplicates(*input_dfs, radius, blocks, max_bucket))
        == expected
    )
    assert {distance for _, _, distance in expected} == set(range(radius + 1))


def test_ignores_same_side_pairs_and_rejects_invalid_radius(spark):
    empty_df = table(spark, [])
    neighbours_df = table(spark, [4, 5])
    assert (
        search_near_duplicates(empty_df, neighbours_df).isEmpty()
        and search_near_duplicates(neighbours_df, empty_df).isEmpty()
    )
    with pytest.raises(ValueError, match="radius < blocks"):
        search_near_duplicates(neighbours_df, neighbours_df, radius=7)
