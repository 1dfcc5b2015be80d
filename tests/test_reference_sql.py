"""Every job with a reference statement returns the same rows as that statement in DuckDB."""

import pytest
from compare import diff
from datasets import data_dir

from tickerlake import reference_sql
from tickerlake.plans import jobs

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", reference_sql.names())
def test_matches_reference(spark, name, folder):
    path = data_dir() / folder
    if not path.exists():
        pytest.skip(f"{path} not present")
    result = getattr(jobs, name)(spark, str(path))
    assert diff(result, str(path), reference_sql.statement(name)) is None
