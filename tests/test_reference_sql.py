"""Every operator with a reference query returns the same rows as DuckDB on the same tables.

Run on the sample tables and on the small copy with NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from dailypulse.operators import sql as reference
from dailypulse.plans import catalog, primitives
from dailypulse.plans import sql as plan_reference
from tests.helpers import assert_same_rows


def _runner(name):
    for module, attr in ((primitives, f"{name}_rows"), (catalog, name), (primitives, name)):
        if hasattr(module, attr):
            return getattr(module, attr)
    return None


def _sql(name, as_of):
    if name in reference.names():
        return reference.load(name, as_of)
    return plan_reference.load(name, as_of)


NAMES = [n for n in reference.names() + plan_reference.names() if _runner(n) is not None]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, data_root, folder, name):
    import os

    data_dir = os.path.join(data_root, folder)
    df = _runner(name)(spark, data_dir)
    assert_same_rows(df, data_dir, _sql(name, catalog.DEFAULT_AS_OF))
