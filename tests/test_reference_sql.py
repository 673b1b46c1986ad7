"""Every job that has a reference statement returns exactly what the statement returns."""

import pytest

from roadmart import jobs
from roadmart.reference_sql import names, reference_sql
from tests.support import assert_same_rows, data_dir, duck

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def connections():
    return {folder: duck(data_dir(folder)) for folder in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", names())
def test_job_matches_reference(spark, connections, name, folder):
    df = getattr(jobs, name)(spark, data_dir(folder))
    assert_same_rows(df, connections[folder], reference_sql(name))
