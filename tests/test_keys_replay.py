"""Replaying key requests in order, checked against a plain sequential simulation."""

from __future__ import annotations

import json
import os
import re

import pyarrow as pa
import pytest

from shopfloor.plans import keys
from shopfloor.plans.load import published_load
from shopfloor.plans.tables import tables_of
from shopfloor.session import shared_dir


def _key(entity, text):
    if text is None:
        return None
    t = text.strip(" ")
    pattern = r"[0-9]{1,5}" if entity == "city" else r"[0-9]{1,18}"
    return int(t) if re.fullmatch(pattern, t) else None


def simulate(t, requests, actions):
    """The queue applied one request at a time to in-memory copies of the tables."""
    cities = {int(r.zip) for r in t.city.collect()}
    customers = {r.id: int(r.zip) for r in t.customer.collect()}
    products = {r.id for r in t.product.collect()}
    orders = {r.id: r.customer_id for r in t.order.collect()}
    lines = {(r.order_id, r.product_id): r.quantity for r in t.orderline.collect()}
    ident = {e: {k: k for k in ks} for e, ks in
             (("city", cities), ("customer", customers), ("product", products), ("order", orders))}
    hops = {e: {} for e in ident}
    outcome = {}
    for r in sorted(requests, key=lambda r: r.request_id):
        entity, action = r.entity.strip(" ").lower(), r.action.strip(" ").lower()
        if action not in actions:
            continue
        old, new = _key(entity, r.old_key), _key(entity, r.new_key)
        keys_now = {"city": cities, "customer": customers, "product": products, "order": orders}[entity]
        if old is None or old not in keys_now:
            outcome[r.request_id] = "missing"
            continue
        if action == "delete":
            refs = {"city": lambda: any(z == old for z in customers.values()),
                    "customer": lambda: any(c == old for c in orders.values()),
                    "product": lambda: any(p == old for _, p in lines),
                    "order": lambda: False}[entity]()
            if refs:
                outcome[r.request_id] = "refused"
                continue
            outcome[r.request_id] = "applied"
            if entity == "city":
                cities.discard(old)
            elif entity == "customer":
                del customers[old]
            elif entity == "product":
                products.discard(old)
            else:
                del orders[old]
                for k in [k for k in lines if k[0] == old]:
                    del lines[k]
            ident[entity].pop(old)
            continue
        if new is None or new in keys_now:
            outcome[r.request_id] = "collision"
            continue
        outcome[r.request_id] = "applied"
        origin = ident[entity].pop(old)
        ident[entity][new] = origin
        hops[entity][origin] = hops[entity].get(origin, 0) + 1
        if entity == "city":
            cities.discard(old)
            cities.add(new)
            for c, z in list(customers.items()):
                if z == old:
                    customers[c] = new
        elif entity == "customer":
            customers[new] = customers.pop(old)
            for o, c in list(orders.items()):
                if c == old:
                    orders[o] = new
        elif entity == "product":
            products.discard(old)
            products.add(new)
            for (o, p) in [k for k in lines if k[1] == old]:
                lines[(o, new)] = lines.pop((o, p))
        else:
            orders[new] = orders.pop(old)
            for (o, p) in [k for k in lines if k[0] == old]:
                lines[(new, p)] = lines.pop((o, p))
    chains = {(e, origin, key, hops[e][origin]) for e in ident for key, origin in ident[e].items()
              if key != origin}
    final = {"City": cities, "Customer": customers, "Product": products, "Order": orders,
             "Orderline": lines}
    return outcome, chains, final


@pytest.mark.parametrize("which", ["small", "odd"])
def test_replay_matches_simulation(spark, sf_small, odd_dir, which):
    source = sf_small if which == "small" else odd_dir
    if not os.path.isdir(source):
        pytest.skip("no odd tables")
    t = tables_of(published_load(spark, source))
    requests = keys._requests(spark, source)
    rows = requests.collect()

    outcome, _, final = simulate(t, rows, ("delete", "rekey"))
    got = {r.request_id: r.outcome for r in keys.apply_key_requests(spark, source).collect()}
    assert got == outcome

    replayed = keys.replay_requests(t, requests, ("delete", "rekey"))
    history = spark.createDataFrame(
        [(i, r.id) for i, r in enumerate(t.product.collect())], "id long, product_id long")
    tables = keys.apply_replay(t, replayed, history)
    assert sorted(r.product_id for r in tables["PriceHistory"].collect()) == sorted(final["Product"])
    assert {int(r.zip) for r in tables["City"].collect()} == final["City"]
    assert {r.id: int(r.zip) for r in tables["Customer"].collect()} == final["Customer"]
    assert {r.id for r in tables["Product"].collect()} == final["Product"]
    assert {r.id: r.customer_id for r in tables["Order"].collect()} == final["Order"]
    assert {(r.order_id, r.product_id): r.quantity
            for r in tables["Orderline"].collect()} == final["Orderline"]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_rekeys_and_chains_match_simulation(spark, sf_small, odd_dir, which):
    source = sf_small if which == "small" else odd_dir
    if not os.path.isdir(source):
        pytest.skip("no odd tables")
    t = tables_of(published_load(spark, source))
    rows = keys._requests(spark, source).collect()
    outcome, chains, _ = simulate(t, rows, ("rekey",))
    got = {r.request_id: r.outcome for r in keys.update_key_cascade(spark, source).collect()}
    assert got == outcome
    got_chains = {(r.entity, int(r.original_key), int(r.final_key), r.hops)
                  for r in keys.resolve_rekey_chains(spark, source).collect()}
    assert got_chains == chains


def test_chain_of_rekeys_through_a_freed_key(spark, tmp_path):
    """a->b, then c->a (a is free again), then b->a collides, then a->d moves c's row."""
    from fixtures import at, write_golden, write_requests
    folder = write_golden(str(tmp_path / "chain"))
    # Made-up requests on the made-up products 1, 2 and 3.
    write_requests(folder, [(1, at(1), "product", "rekey", "1", "7"),
                            (2, at(2), "product", "rekey", "2", "1"),
                            (3, at(3), "product", "rekey", "7", "1"),
                            (4, at(4), "product", "rekey", "1", "8"),
                            (5, at(5), "product", "rekey", "9", "10")])
    got = {r.request_id: r.outcome for r in keys.update_key_cascade(spark, folder).collect()}
    assert got == {1: "applied", 2: "applied", 3: "collision", 4: "applied", 5: "missing"}
    chains = {(int(r.original_key), int(r.final_key), r.hops)
              for r in keys.resolve_rekey_chains(spark, folder).collect()}
    assert chains == {(1, 7, 1), (2, 8, 2)}


def test_long_keys_stay_exact(spark):
    """Keys next to each other beyond 2^53, which floating-point numbers cannot tell apart."""
    base = 900719925474099300
    shared_dir(spark)
    requests = spark.createDataFrame([
        (1, "product", "rekey", base + 3, base + 5), (2, "product", "rekey", base + 5, base + 4),
        (3, "product", "delete", base + 4, None)],
        "request_id long, entity string, action string, old long, new long")
    present = spark.createDataFrame([("product", base + 3), ("product", base + 4)], "entity string, key long")
    rows = keys.replay_entity(requests, present, None).collect()
    assert {r.request_id: r.outcome for r in rows if r.kind == "request"} == {
        1: "applied", 2: "collision", 3: "applied"}
    assert {(r.identity, r.final_key, r.deleted_at) for r in rows if r.kind == "row"} == {
        (base + 3, base + 5, None), (base + 4, None, 3)}


def test_one_task_replays_many_components():
    """Components follow one another in a task's batches, and one may go on in the next batch."""
    def batch(*rows):
        return pa.RecordBatch.from_pylist([dict(zip(keys._REPLAY_INPUT, row)) for row in rows], schema=pa.schema(
            [(c, pa.string() if c in ("entity", "action") else pa.bool_() if c in ("present", "perm", "blocked")
              else pa.int64()) for c in keys._REPLAY_INPUT]))

    def key(component, key, perm=None):
        return "order", component, None, None, None, None, key, True, perm, None, None

    def request(component, request_id, action, old, new=None):
        return "order", component, request_id, action, old, new, None, None, None, None, False

    batches = [batch(key(1, 1), request(1, 5, "rekey", 1, 2)),
               batch(request(1, 9, "rekey", 2, 3), key(7, 7, True), request(7, 6, "delete", 7), key(8, 8)),
               batch(request(8, 4, "delete", 8), request(8, 8, "delete", 8))]
    out = [tuple(row.values()) for b in keys._replay(iter(batches)) for row in b.to_pylist()]
    assert sorted(out, key=str) == sorted([
        ("request", "order", 5, "applied", 1, None, None, None), ("request", "order", 9, "applied", 1, None, None, None),
        ("row", "order", None, None, 1, 3, None, 2), ("request", "order", 6, "refused", 7, None, None, None),
        ("request", "order", 4, "applied", 8, None, None, None), ("request", "order", 8, "missing", None, None, None, None),
        ("row", "order", None, None, 8, None, 4, 0)], key=str)
