from __future__ import annotations

import random

from quarry.operators.reachable import smallest_reachable


def test_chain_cycle_and_null_ends(spark):
    chain = [(k, k + 1) for k in range(40)]
    random.Random(1).shuffle(chain)
    rows = [*chain, (100, 102), (102, 101), (101, 100), (200, 200), (None, 5), (7, None)]
    got = {r.vertex: r.smallest for r in smallest_reachable(spark.createDataFrame(rows, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(41)} | {100: 100, 101: 100, 102: 100, 200: 200}


def test_no_links(spark):
    assert smallest_reachable(spark.createDataFrame([], "a long, b long")).count() == 0
