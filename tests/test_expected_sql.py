"""Every job that ships expected-result SQL returns the same rows as that SQL."""

import pytest

from conftest import duck_for, sf_dir
from compare import assert_same_rows, duck_rows, spark_rows
from signoff import runs
from signoff.sql import all_expected_sql

CASES = sorted(all_expected_sql())
_DUCKS = {}


def _duck(folder):
    if folder not in _DUCKS:
        _DUCKS[folder] = duck_for(sf_dir(folder))
    return _DUCKS[folder]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_expected_sql(spark, name, folder):
    sql = all_expected_sql()[name]
    con = _duck(folder)
    df = getattr(runs, name)(spark, sf_dir(folder))
    expected = duck_rows(con, sql)
    assert len(df.columns) == len(con.execute(sql).description)
    assert_same_rows(spark_rows(df), expected, f"{name}@{folder}")
