"""The stored catalogue: deliveries merge in, in any order, and prices hold from their day on."""

from datetime import datetime
from decimal import Decimal

from basketlens.operators.catalogue import catalogue_versions, price_as_of_purchase, upsert_catalogue
from basketlens.plans.catalogue import merge_into_catalogue
from basketlens.sources import tables
from frames import diff


def test_deliveries_in_any_order_give_one_catalogue(spark, small_dir, tmp_path):
    products, revisions = tables.products(spark, small_dir), tables.product_revisions(spark, small_dir)
    expected = upsert_catalogue(products, revisions).toPandas()
    parts = [revisions.where(f"pmod(hash(revision_id), 3) = {part}") for part in range(3)]
    for name, order in (("forward", (0, 1, 2)), ("backward, one sent twice", (2, 1, 1, 0))):
        home = str(tmp_path / name)
        for turn, part in enumerate(order):
            # Listings come with the second delivery: until then products are known by revisions alone.
            found = merge_into_catalogue(spark, home, products if turn == 1 else products.limit(0), parts[part])
        assert diff(found, expected) is None


def test_prices_hold_from_their_day_on(spark):
    day = [datetime(2024, 1, d) for d in range(1, 10)]
    products = spark.createDataFrame([(1, "tea", Decimal("2.00"), "drinks")], tables.PRODUCTS)
    rows = [{"revision_id": i, "product_id": p, "revised_at": t, "product_name": None, "price": price, "category": c} for i, p, t, price, c in [
        (1, 1, day[3], Decimal("3.00"), None), (2, 1, day[3], None, "hot drinks"), (3, 1, day[5], Decimal("4.00"), None), (4, 2, day[4], None, "new")]]
    revisions = spark.createDataFrame([[r[f] for f in tables.PRODUCT_REVISIONS.names] for r in rows + rows[:1]], tables.PRODUCT_REVISIONS)
    lines = spark.createDataFrame([(i, p, t, 2) for i, (p, t) in enumerate(
        [(1, day[0]), (1, day[3]), (1, day[4]), (1, day[8]), (2, day[3]), (2, day[4]), (None, day[4]), (9, day[4])])],
        "line_id long, product_id long, purchased_at timestamp_ntz, items long")
    found = price_as_of_purchase(lines, catalogue_versions(products, revisions)).orderBy("line_id").collect()
    assert [(r.price and float(r.price), r.category, r.amount and float(r.amount)) for r in found] == [
        (2.0, "drinks", 4.0), (3.0, "hot drinks", 6.0), (3.0, "hot drinks", 6.0), (4.0, "hot drinks", 8.0),
        (None, None, None), (None, "new", None), (None, None, None), (None, None, None)]
