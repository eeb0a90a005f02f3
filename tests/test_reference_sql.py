"""Each query with reference SQL returns what DuckDB returns for that SQL."""

import importlib

import pytest

from oracle import SQL_FOLDER, compare, reference_sql

MODULES = [
    "archive", "cleaning", "enrichment", "indexing", "ingest", "journeys", "loads", "regions", "scans", "search", "sql_access", "streaming.documents", "summaries", "tables", "typed", "writes",
]


def job(name):
    for m in MODULES:
        mod = importlib.import_module(f"tessera.{m if '.' in m else 'plans.' + m}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


NAMES = sorted(p.stem for p in SQL_FOLDER.glob("*.sql"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_dir, name, folder):
    path = f"{data_dir}/{folder}"
    diff = compare(job(name)(spark, path), path, reference_sql(name))
    assert diff is None, diff
