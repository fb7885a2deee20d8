"""Tests that bucket tiling produces exactly the required candidate pairs."""

from collections import Counter
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa

from shopwright.llm.support.buckets import get_tile_pairs, filter_shared_buckets, tiles
from tests.building import make_df
from tests.comparing import collect_rows


def test_pairs_with_unsettled_member_are_compared_once_in_bounded_tiles(spark):
    members = [(0, n, 1, n >= 20) for n in range(100)]
    members += [(1, n, 1, True) for n in range(100, 150)]
    members += [(2, 150, 99, False), (2, 151, 99, False)]
    tiles_df = tiles(
        make_df(spark, members, "bucket long, id long, load long, settled boolean"), 8
    )

    pair_counts = Counter()
    for _, rows in groupby(
        collect_rows(tiles_df, "tile", "side", "id"), key=lambda row: row[0]
    ):
        _, sides, ids = zip(*rows)
        assert len(ids) <= 32
        left, right, pair_mask = get_tile_pairs(pa.record_batch({"side": sides}))
        pair_counts.update(
            frozenset((ids[left][i], ids[right][j])) for i, j in np.argwhere(pair_mask)
        )
    expected = [pair for pair in combinations(range(100), 2) if min(pair) < 20] + [
        (150, 151)
    ]
    assert pair_counts == Counter(map(frozenset, expected))


def test_drops_singleton_and_duplicate_buckets(spark):
    buckets = {1: [1], 2: [1, 2], 3: [1, 2], 4: [1, 2, 3]}
    rows = [
        (bucket, member) for bucket, members in buckets.items() for member in members
    ]
    filtered_df = filter_shared_buckets(make_df(spark, rows, "bucket long, id long"))
    assert set(collect_rows(filtered_df, "bucket", "size")) == {(2, 2), (4, 3)}
