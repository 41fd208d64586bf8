"""Identity components agree with a union-find over the same links."""

from __future__ import annotations

from pyspark.sql import functions as F

from petstar.operators import identity, star as star_ops
from petstar.operators.star import entity_key
from petstar.plans import analytics, star
from petstar.schema import DIM_CUSTOMER


class UnionFind:
    def __init__(self):
        self.parent: dict = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb, key=repr)] = min(ra, rb, key=repr)


def _components(pairs, members):
    uf = UnionFind()
    for m in members:
        uf.find(("m", m))
    for m, hub in pairs:
        uf.union(("m", m), ("h", hub))
    groups: dict = {}
    for m in members:
        groups.setdefault(uf.find(("m", m)), []).append(m)
    return {m: (min(g), g) for g in groups.values() for m in g}


def test_customer_entities_match_union_find(spark, odd):
    typed = star.typed_sales(spark, odd)
    dim = star_ops.dim_customer(typed)
    members = [r[0] for r in dim.select("customer_key").collect()]
    pairs = [(k, "e:" + e.lower()) for k, e in dim.select("customer_key", "email").collect() if e]
    pairs += [
        (k, f"i:{i}")
        for k, i in typed.select(entity_key(DIM_CUSTOMER), "sale_customer_id").collect()
        if i is not None
    ]
    expected = _components(pairs, members)
    got = {r[0]: (r[1], r[2]) for r in identity.customer_entity_resolution(typed, dim).collect()}
    assert set(got) == set(members)
    for key, (label, group) in expected.items():
        assert got[key] == (label, len(group))


def test_product_components_match_union_find(spark, odd):
    typed = star.typed_sales(spark, odd).where(F.col("sale_product_id").isNotNull() & F.col("product_name").isNotNull())
    rows = typed.select("sale_product_id", "product_name", "product_category").distinct().collect()
    pairs = [(r[0], (r[1], r[2])) for r in rows]
    members = sorted({r[0] for r in rows})
    expected = _components(pairs, members)
    hubs_of: dict = {}
    for m, h in pairs:
        hubs_of.setdefault(expected[m][0], set()).add(h)
    got = {r[0]: (r[1], r[2], r[3]) for r in analytics.product_identity_components(spark, odd).collect()}
    assert set(got) == set(members)
    for m, (label, group) in expected.items():
        assert got[m] == (label, len(group), len(hubs_of[label]))


def test_long_chain_settles_within_round_limit(spark):
    # A path of 300 members, each linked to the next through its own hub, numbered so
    # the smallest member sits at one end: one hop per round would need 300 rounds.
    from petstar.operators.graph import member_components

    n = 300
    pairs = [(f"m{i:04d}", f"h{i}") for i in range(n - 1)] + [(f"m{i + 1:04d}", f"h{i}") for i in range(n - 1)]
    pairs.append(("m0299", "h-end"))
    names = [f"m{i:04d}" for i in range(n)] + ["lonely"]
    members = spark.createDataFrame([(m,) for m in names], "member string")
    edges = spark.createDataFrame(pairs, "member string, hub string")
    got = {r["member"]: r["label"] for r in member_components(members, edges, max_rounds=30).collect()}
    expected = _components(pairs, names)
    assert got == {m: label for m, (label, _) in expected.items()}


def test_customer_lifetime_value_matches_brute_force(spark, odd):
    from decimal import Decimal

    typed = star.typed_sales(spark, odd)
    resolution = identity.customer_entity_resolution(typed, star_ops.dim_customer(typed))
    entity_of = {r[0]: (r[1], r[2]) for r in resolution.collect()}
    rows = typed.select(
        entity_key(DIM_CUSTOMER), "customer_email", "sale_quantity", "sale_total_price", "sale_date"
    ).collect()
    expected: dict = {}
    for key, email, qty, price, day in rows:
        ent, size = entity_of[key]
        e = expected.setdefault(ent, {"size": size, "emails": set(), "sales": 0, "units": None, "spent": None, "days": []})
        e["sales"] += 1
        if email and email.lower():
            e["emails"].add(email.lower())
        if qty is not None:
            e["units"] = (e["units"] or 0) + qty
        if price is not None:
            e["spent"] = (e["spent"] or Decimal(0)) + price
        if day is not None:
            e["days"].append(day)
    order = sorted(expected, key=lambda k: (expected[k]["spent"] is None, -(expected[k]["spent"] or 0), k))
    got = {r["entity_key"]: r for r in analytics.customer_lifetime_value(spark, odd).collect()}
    assert set(got) == set(expected)
    for rank, ent in enumerate(order, start=1):
        e, g = expected[ent], got[ent]
        first = min(e["days"]) if e["days"] else None
        last = max(e["days"]) if e["days"] else None
        assert g["snapshots"] == e["size"]
        assert g["emails"] == len(e["emails"])
        assert g["sales"] == e["sales"]
        assert g["units_sold"] == e["units"]
        assert g["revenue"] == e["spent"]
        assert (g["first_sale"], g["last_sale"]) == (first, last)
        assert g["lifetime_days"] == ((last - first).days if first else None)
        assert g["revenue_rank"] == rank
