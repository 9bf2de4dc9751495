"""Every query with SQL that states its result is checked against that SQL
in DuckDB, on the regular sample and on the sample with odd rows."""

import pytest

from starmart.plans import jobs
from starmart.plans.oracles import ORACLE_SQL

from compare import assert_same, duck
from sample_data import data

SAMPLES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SAMPLES)
def sample(request):
    return request.param


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_sql(spark, name, sample):
    folder = data(sample)
    job = getattr(jobs, name)
    assert_same(job(spark, folder), duck(folder), ORACLE_SQL[name])
