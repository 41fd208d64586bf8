"""Customer entities on a made-up table: links by email and source id, found among numbers instead of digests."""

from __future__ import annotations

from petstar.operators import identity
from petstar.operators.cleaning import typed_sales
from petstar.operators.star import dim_customer
from petstar.schema import EXTRACT_FIELDS
from petstar.sources.tables import sale_rows


def test_snapshots_link_by_email_and_source_id(spark, monkeypatch):
    rows = [("Ann", "A@x.org", "1"), ("Anna", "a@x.org", "2"), ("Bo", None, "2"), ("Cy", "c@x.org", "3"), ("Di", "", None), ("Ed", "", None)]
    given = [dict(zip(("customer_first_name", "customer_email", "sale_customer_id"), row)) for row in rows]
    schema = ", ".join(f"{c} string" for c in (*EXTRACT_FIELDS, "source_file"))
    typed = typed_sales(spark.createDataFrame([tuple(r.get(c) for c in (*EXTRACT_FIELDS, "source_file")) for r in given], schema))
    kinds = []
    components = identity.member_components
    monkeypatch.setattr(identity, "member_components", lambda members, edges: kinds.append(dict(edges.dtypes)["member"]) or components(members, edges))
    dim = dim_customer(typed)
    name = {r["customer_key"]: r["first_name"] for r in dim.collect()}
    found = {}
    for r in identity.customer_entity_resolution(typed, dim).collect():
        found.setdefault((r["entity_key"], r["entity_size"]), []).append(r["customer_key"])
    assert sorted(sorted(name[k] for k in keys) for keys in found.values()) == [["Ann", "Anna", "Bo"], ["Cy"], ["Di"], ["Ed"]]
    assert all(entity == min(keys) and size == len(keys) for (entity, size), keys in found.items())
    assert kinds == ["bigint"]


def test_snapshots_are_built_once(spark, sf_small, monkeypatch):
    scans = []
    components = identity.member_components
    scanned = lambda links: links._jdf.queryExecution().executedPlan().toString().count("FileScan")
    monkeypatch.setattr(identity, "member_components", lambda members, links: scans.append(scanned(links)) or components(members, links))
    typed = typed_sales(sale_rows(spark, sf_small))
    identity.customer_entity_resolution(typed, dim_customer(typed))
    # Only the ids that snapshots were sold under are read again; their emails come with their numbers.
    assert scans == [1]
