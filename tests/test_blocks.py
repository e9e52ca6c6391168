"""Building blocks agree with the jobs they are taken from."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopfloor.plans import blocks, buyers


def test_blocks_agree_with_jobs(spark, sf_small):
    view = {r.productID: r.customers for r in buyers.product_buyers_view(spark, sf_small).collect()}
    defaults = {r.product_id: r.customers for r in blocks.null_defaults(spark, sf_small).collect()}
    assert defaults == view
    counts = {r.product_id: r.buyers for r in blocks.scalar_subquery_lookup(spark, sf_small).collect()}
    assert counts == {k: (len(v.split(", ")) if v else 0) for k, v in view.items()}
    ordered = [r.productID for r in blocks.sort_by_key(spark, sf_small).collect()]
    assert ordered == sorted(view)
    unsold = blocks.join_left_chain(spark, sf_small).where(F.col("order_id").isNull())
    assert {r.product_id for r in unsold.collect()} == {k for k, v in view.items() if v == ""}
    empty = {r.ProductID for r in blocks.json_empty_array(spark, sf_small).collect()
             if r.customers == "[]"}
    assert empty == {k for k, v in view.items() if v == ""}
    ids = [r.id for r in blocks.assign_ids_and_defaults(spark, sf_small).orderBy("id").collect()]
    assert ids == list(range(1, len(ids) + 1))
