"""Every query that has reference SQL next to it equals that SQL run by DuckDB
on the same tables (smallest scale and the table copy with odd rows)."""

from __future__ import annotations

import pytest

from comparing import duck, rows_of
from quarry.plans import climate, samples, weather, wiki, words

MODULES = (weather, climate, words, samples, wiki)
PAIRS = [
    (m, name[: -len("_SQL")].lower())
    for m in MODULES
    for name in dir(m)
    if name.endswith("_SQL") and callable(getattr(m, name[: -len("_SQL")].lower(), None))
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,query", PAIRS, ids=[q for _, q in PAIRS])
def test_query_equals_reference_sql(spark, data_dir, folder, module, query):
    tables = f"{data_dir}/{folder}"
    got = rows_of(getattr(module, query)(spark, tables).collect())
    want = rows_of(duck(tables).execute(getattr(module, query.upper() + "_SQL")).fetchall())
    assert got == want
