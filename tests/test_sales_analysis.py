"""Sales by price period and products bought together, worked out by hand and by plain loops."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal
from itertools import combinations

from fixtures import at, write_changes, write_golden, write_prices
from shopfloor.plans.baskets import products_bought_together
from shopfloor.plans.load import published_load
from shopfloor.plans.sale_prices import sales_by_price_period
from shopfloor.plans.tables import tables_of


def test_periods_and_their_sales(spark, tmp_path):
    folder = write_golden(str(tmp_path))
    write_prices(folder, [(1, at(10), 2, "5.00", at(99)), (2, at(10), 2, "19.99", at(10)),  # no change in the end
                          (3, at(20), 2, "7.50", at(20)), (4, at(30), 2, "7.50", at(30)),
                          (5, at(40), 2, "8.00", at(40)),
                          (6, at(50), 77, "1.00", at(50)), (7, at(60), 1, None, at(60))])
    write_changes(folder, [(1, at(5), "insert", 101, 2, 3, at(5)), (2, at(20), "insert", 102, 2, 1, at(20)),
                           (3, at(39), "insert", 103, 2, 2, at(39)), (4, at(50), "insert", 103, 1, 1, at(50))])
    got = {(r.product_id, r.period): (str(r.price), r.valid_from and r.valid_from.minute,
                                      r.valid_to and r.valid_to.minute, r.orders, r.units, r.revenue)
           for r in sales_by_price_period(spark, folder).collect()}
    assert got == {(2, 1): ("19.99", None, 20, 1, 3, Decimal("59.97")),
                   (2, 2): ("7.50", 20, 40, 2, 3, Decimal("22.50")), (2, 3): ("8.00", 40, None, 0, 0, 0), (1, 1): ("1200.50", None, None, 1, 1, Decimal("1200.50")),
                   (3, 1): ("45.00", None, None, 0, 0, 0)}


def test_pairs_equal_plain_counts(spark, sf_small):
    baskets: dict[int, set[int]] = {}
    for line in tables_of(published_load(spark, sf_small)).orderline.collect():
        baskets.setdefault(line.order_id, set()).add(line.product_id)
    each = Counter(p for basket in baskets.values() for p in basket)
    together = Counter(pair for basket in baskets.values() for pair in combinations(sorted(basket), 2))
    got = {(r.product_a, r.product_b): r for r in products_bought_together(spark, sf_small).collect()}
    assert {pair: r.orders_together for pair, r in got.items()} == together
    for (a, b), r in got.items():
        assert (r.orders_a, r.orders_b) == (each[a], each[b])
        assert abs(r.lift - together[a, b] * len(baskets) / (each[a] * each[b])) < 1e-9 * r.lift
