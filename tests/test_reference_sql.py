"""Every job agrees with its reference SQL, run by DuckDB on the same tables."""

import pytest

from oracle import diff, duck, rows_of_duck, rows_of_spark
from registry import CHECKED, ORDERED


@pytest.fixture(scope="module")
def connections(sf001, odd):
    return {"sf0.01": (sf001, duck(sf001)), "odd": (odd, duck(odd))}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CHECKED))
def test_matches_reference_sql(spark, connections, name, folder):
    data_dir, con = connections[folder]
    job, sql = CHECKED[name]
    df = job(spark, data_dir)
    got = rows_of_spark(df)
    cols, expected = rows_of_duck(con, sql)
    assert df.columns == cols
    extra, missing = diff(got, expected)
    assert not extra and not missing, (list(extra.items())[:3], list(missing.items())[:3])
    if name in ORDERED:
        assert got == expected
