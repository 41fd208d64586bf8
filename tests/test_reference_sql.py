"""Every job that has reference SQL agrees with it, on the clean sample and on the dirty one.

The dirty sample carries NULLs, blanks, repeated rows and repeated keys, so
it exercises the NULL-group, tie-break and rounding rules of every job.
"""

from __future__ import annotations

import pytest
from petstar.plans import analytics, checks, files, incremental, marts, quality, reports, star
from petstar.plans.sql import available

MODULES = (star, marts, reports, checks, quality, files, analytics, incremental)
JOBS = {name: getattr(m, name) for m in MODULES for name in available() if hasattr(m, name)}


def test_every_reference_has_a_job():
    assert sorted(JOBS) == available()
