"""Recommendations don't depend on the way in which a basket is served."""

import pytest
from basketlens.plans import affinity


@pytest.mark.parametrize("small_basket, sent_products", [(0, 0), (3, 0), (3, 50), (64, 50)])
def test_baskets_of_all_sizes_get_their_best_products(spark, monkeypatch, small_basket, sent_products):
    monkeypatch.setattr(affinity, "SMALL_BASKET", small_basket)
    monkeypatch.setattr(affinity, "SENT_PRODUCTS", sent_products)
    baskets = {m: {(m * p * p + p) % 23 for p in range(1 + m % 7)} for m in range(60)}
    bought = spark.createDataFrame([(m, p) for m, own in baskets.items() for p in own], "member_number long, product_id long")
    pairs = affinity.bought_together(bought, 3).localCheckpoint()
    confidence = {(r.product_id, r.other_product_id): r.confidence for r in pairs.collect()}
    expected = set()
    for member, own in baskets.items():
        scores = {}
        for (a, b), share in confidence.items():
            if a in own and b not in own:
                scores[b] = max(share, scores.get(b, 0))
        best = sorted(scores, key=lambda p: (-scores[p], p))[:5]
        expected |= {(member, rank, p, scores[p]) for rank, p in enumerate(best, 1)}
    assert expected and {tuple(r) for r in affinity.recommended(bought, pairs, 5).collect()} == expected
