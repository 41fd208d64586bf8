"""Plans of the star join: no dimension is gathered on one machine, however small Spark takes it to be."""

from __future__ import annotations

import re

from petstar.operators import star as star_ops
from petstar.plans import star


def test_dimensions_are_never_broadcast(spark, sf_small):
    # So small that Spark's own estimate would choose a broadcast for every dimension.
    plan = star_ops.star_join(star_ops.star_tables(star.typed_sales(spark, sf_small)))._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan and plan.count("SortMergeJoin") == 4


def test_fact_rows_are_computed_by_methods_that_the_jvm_compiles(spark, sf_small, capsys):
    star.fact_sales(spark, sf_small).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # HotSpot leaves longer methods to its interpreter.
    assert sizes and max(sizes) < 8000
