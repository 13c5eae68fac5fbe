"""Every query with reference SQL returns the same rows as DuckDB running it."""

import os

import pytest

from farebox.plans import lake, operations, trips
from farebox.plans.reference_sql import reference_sql
from tests.oracle import compare

MODULES = (trips, lake, operations)


def _query(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_matches_reference_sql(spark, sf01, name):
    problems = compare(_query(name)(spark, sf01), sf01, reference_sql()[name])
    assert problems == []


def test_every_reference_has_a_query():
    for name in reference_sql():
        assert callable(_query(name))


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_matches_reference_sql_on_odd_tables(spark, data_root, name):
    """The same comparison on a small copy of the tables with nulls, repeated rows and repeated keys."""
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale factors")
    problems = compare(_query(name)(spark, odd), odd, reference_sql()[name])
    assert problems == []
