"""Every query with reference SQL returns exactly what DuckDB computes from the same tables."""

import os

import pytest

from compare import SQL_DIR, diff
from feedloom.plans import catalog_queries as cq
from feedloom.plans import monitoring_queries as mq

QUERIES = {
    "normalize_nulls": cq.normalize_nulls_query,
    "source_stem": cq.source_stems,
    "count_by_keys": cq.count_by_sku,
}
for _module in (cq, mq):
    for _path in SQL_DIR.glob("*.sql"):
        if _path.stem not in QUERIES and hasattr(_module, _path.stem):
            QUERIES[_path.stem] = getattr(_module, _path.stem)

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def test_every_sql_file_has_a_query():
    assert set(NAMES) <= set(QUERIES), set(NAMES) - set(QUERIES)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, data_dir, name, scale):
    root = os.path.join(data_dir, scale)
    if not os.path.isdir(root):
        root = os.path.join(os.path.dirname(data_dir.rstrip("/")), scale)
    if not os.path.isdir(root):
        pytest.skip(f"no {scale} tables")
    sql = (SQL_DIR / f"{name}.sql").read_text()
    assert diff(QUERIES[name](spark, root), root, sql) == ""
