"""Connected components of long chains, shared hubs and odd links."""

from __future__ import annotations

from carelake.operators.components import connected_components


def test_long_chain_shared_hub_and_odd_links(spark):
    n = 10_000
    step = 7_919  # visits the chain's nodes out of order
    chain = [(i * step % n, (i + 1) * step % n) for i in range(n - 1)]
    hub = [(20_000 + i, 99_999) for i in range(5_000)]
    odd = [(30_001, 30_001), (30_003, 30_002), (30_002, 30_003), (None, 5), (7, None)]
    got = dict(
        (r.node, r.label)
        for r in connected_components(spark.createDataFrame(chain + hub + odd, "a long, b long")).collect()
    )
    assert {got[i] for i in range(n)} == {0}
    assert {got[a] for a, _ in hub} == {20_000} == {got[99_999]}
    assert (got[30_001], got[30_002], got[30_003]) == (30_001, 30_002, 30_002)
    assert len(got) == n + 5_001 + 3


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
