"""Every query that has reference SQL returns the same rows as DuckDB."""

import os

import pytest

from flightlake import sql as S
from flightlake.plans import jobs
from tests.oracle import reference_rows, rows

NAMES = S.available()


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, data_root, dataset, name):
    root = os.path.join(data_root, dataset)
    if not os.path.isdir(root):
        pytest.skip(f"{dataset} missing")
    job = getattr(jobs, f"run_{name}")
    got = rows(job(spark, root).collect())
    assert got == reference_rows(root, name)
