"""Round trips: CSV facets bind by column name; exports keep NULLs, quotes and newlines."""

from __future__ import annotations

import os
import tempfile

from docketlens.operators.merge import merge_case_sources
from docketlens.schemas import FACETS
from docketlens.sources.sinks import write_csv
from docketlens.sources.tables import read_case_sources


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_csv_facets_with_reordered_columns_merge_like_parquet(spark, small):
    work = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    parquet = read_case_sources(spark, small)
    for name, df in parquet.items():
        reordered = df.select(*reversed(df.columns))
        write_csv(reordered, os.path.join(work, f"{name}.csv"))
    csv = read_case_sources(spark, work, fmt="csv", multiline=True)
    a = merge_case_sources(*(parquet[n] for n in FACETS))
    b = merge_case_sources(*(csv[n] for n in FACETS))
    assert a.columns == b.columns
    assert _rows(a) == _rows(b)


def test_missing_lookup_path_is_an_error(spark):
    import pytest

    from docketlens.operators.statutes import load_statute_lookup, normalize_statute_lookup
    with pytest.raises(FileNotFoundError):
        load_statute_lookup(spark, "/tmp/does-not-exist-lookup")
    assert load_statute_lookup(spark, None) is None
    with pytest.raises(ValueError):
        normalize_statute_lookup(spark.createDataFrame([("1",)], "section string"))
