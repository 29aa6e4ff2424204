"""Tests for SQL definitions, which specify the exact results of their corresponding queries."""

import pytest
from tripflow.catalog import dataset_queries
from tripflow.definitions import PACKAGE_ROOT, load_sql_definition

QUERIES = dataset_queries()
QUERIES_WITH_SQL = [
    name for name in QUERIES if any(PACKAGE_ROOT.glob(f"*/sql/{name}.sql"))
]


def test_unknown_definition_raises_lookup_error():
    with pytest.raises(LookupError):
        load_sql_definition("no_such_statement")
