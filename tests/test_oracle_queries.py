"""Each job against its reference SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest

from flowlens.operators.sql import available, reference_sql
from flowlens.plans import jobs
from tests.compare import assert_same

NAMES = [n for n in available() if hasattr(jobs, n)]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_matches_reference_sql(spark, request, name, folder_name):
    folder = request.getfixturevalue(folder_name)
    assert_same(getattr(jobs, name)(spark, folder), folder, reference_sql(name))
