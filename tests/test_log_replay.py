"""Replaying the three logs in order of time, checked against a plain simulation, one event at a time."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from shopfloor.plans import replay
from shopfloor.plans.load import fresh_warehouse
from shopfloor.plans.replay import replay_logs
from shopfloor.plans.tables import read_table, tables_of
from shopfloor.model import TABLES
from shopfloor.sources.feeds import KEY_REQUESTS, ORDERLINE_CHANGES, PRICE_UPDATES, SCHEMAS

START = dt.datetime(2025, 1, 1)


def made_up_logs(seed):
    """Tables of a few rows, and logs whose events often touch the same keys."""
    rng = random.Random(seed)
    tables = {"City": [(Decimal(z), f"c{z}", "NY") for z in range(1, 5)],
              "Customer": [(i, "f", "l", "e", "a", None, None, None, Decimal(1 + i % 3)) for i in range(1, 6)],
              "Product": [(i, f"p{i}", Decimal(i), 9) for i in range(1, 7)],
              "Order": [(i, START.date(), None, 1 + i % 4) for i in range(1, 9)],
              "Orderline": [(o, p, 1) for o in range(1, 9) for p in range(1, 7) if rng.random() < 0.15],
              "PriceHistory": []}
    logs = {name: [] for name in (KEY_REQUESTS, PRICE_UPDATES, ORDERLINE_CHANGES)}
    now = START
    for n in range(220):
        now += dt.timedelta(seconds=rng.choice((0, 0, 5)))
        kind = rng.random()
        if kind < 0.3:
            entity = rng.choice(("product", "product", "order", "customer", "city"))
            rekey = rng.random() < 0.4
            logs[KEY_REQUESTS].append((n, now, entity, "rekey" if rekey else "delete", f" {rng.randrange(1, 10)}",
                                       str(rng.randrange(1, 10)) if rekey else None))
        elif kind < 0.5:
            logs[PRICE_UPDATES].append((n, now, rng.randrange(1, 9), rng.choice((None, Decimal(1), Decimal(2))), now))
        else:
            logs[ORDERLINE_CHANGES].append((n, now, rng.choice(("insert", "Delete ", "delete", "update")),
                                            rng.choice((None, *range(1, 10))), rng.randrange(1, 9),
                                            rng.choice((None, 0, 2, 3)), now))
    logs[PRICE_UPDATES] += logs[PRICE_UPDATES][:5]  # delivered twice
    logs[ORDERLINE_CHANGES] += logs[ORDERLINE_CHANGES][-5:]
    return tables, logs


def simulate(tables, logs):
    rows = {name: {r[:2] if name == "Orderline" else int(r[0]): list(r) for r in tables[name]} for name in tables}
    children = {"city": ("City", "Customer", 8), "customer": ("Customer", "Order", 3),
                "product": ("Product", "Orderline", 1), "order": ("Order", "Orderline", 0)}
    events = sorted({(e[1], rank, e[0]): (name, e)
                     for rank, (name, log) in enumerate(logs.items()) for e in log}.items())
    for _, (name, e) in events:
        lines, products, history = rows["Orderline"], rows["Product"], rows["PriceHistory"]
        if name == ORDERLINE_CHANGES:
            op, key, quantity = e[2].strip().lower(), e[3:5], e[5]
            if op == "delete":
                lines.pop(key, None)
            elif op == "insert" and (quantity or 0) >= 1 and key[0] in rows["Order"] and key[1] in products:
                lines[key] = [*key, quantity]
        elif name == PRICE_UPDATES:
            if e[3] is not None and e[2] in products:
                if products[e[2]][2] != e[3]:
                    n = len(history) + rows.setdefault("lost", 0) + 1
                    history[n] = [n, products[e[2]][2], e[3], e[1], e[2]]
                products[e[2]][2] = e[3]
        else:
            parent, child, column = children[e[2]]
            old, new = int(e[4]), e[5] and int(e[5])
            if old not in rows[parent]:
                continue
            refs = [k for k, r in rows[child].items() if r[column] == old]
            if e[3] == "delete" and (e[2] == "order" or not refs):
                del rows[parent][old]
                for k in refs:
                    del rows[child][k]
                for k in [k for k, r in history.items() if e[2] == "product" and r[4] == old]:
                    del history[k]
                    rows["lost"] = rows.get("lost", 0) + 1
            elif e[3] == "rekey" and new not in rows[parent]:
                kind = type(next(iter(rows[parent].values()))[0])
                rows[parent][new] = [kind(new), *rows[parent].pop(old)[1:]]
                for k in refs:
                    row = rows[child].pop(k)
                    row[column] = kind(new)
                    rows[child][tuple(row[:2]) if child == "Orderline" else k] = row
                for r in history.values():
                    if e[2] == "product" and r[4] == old:
                        r[4] = new
    return {name: sorted(map(tuple, rows[name].values())) for name in TABLES}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_tables_equal_a_simulation(spark, seed):
    tables, logs = made_up_logs(seed)
    wh = fresh_warehouse(spark, "replay-test")
    wh.publish({name: spark.createDataFrame(rows, TABLES[name].schema) for name, rows in tables.items()})
    replay_logs(wh, *[spark.createDataFrame(logs[name], SCHEMAS[name])
                      for name in (ORDERLINE_CHANGES, PRICE_UPDATES, KEY_REQUESTS)])
    expected = simulate(tables, logs)
    for name in TABLES:
        assert sorted(map(tuple, read_table(wh, name).collect())) == expected[name], name
    t = tables_of(wh)
    assert t.orderline.join(t.product, t.orderline.product_id == t.product.id, "left_anti").isEmpty()


def test_deletes_asked_for_in_vain_need_no_pass_each(spark, monkeypatch):
    """A product with a line is asked to go eight times, then loses its line and goes."""
    passes = []
    found = replay.deletes_with_lines
    monkeypatch.setattr(replay, "deletes_with_lines", lambda *args: passes.append(1) or found(*args))
    tables, _ = made_up_logs(1)
    tables["Orderline"] = [(1, 1, 1)]
    asked = [(n, START + dt.timedelta(hours=n), "product", "delete", "1", None) for n in range(1, 10)]
    gone = [(1, START + dt.timedelta(hours=8.5), "delete", 1, 1, None, START)]
    wh = fresh_warehouse(spark, "replay-test")
    wh.publish({name: spark.createDataFrame(rows, TABLES[name].schema) for name, rows in tables.items()})
    replay_logs(wh, spark.createDataFrame(gone, SCHEMAS[ORDERLINE_CHANGES]),
                spark.createDataFrame([], SCHEMAS[PRICE_UPDATES]), spark.createDataFrame(asked, SCHEMAS[KEY_REQUESTS]))
    assert sorted(r.id for r in read_table(wh, "Product").collect()) == [2, 3, 4, 5, 6]
    assert len(passes) <= 3
