from __future__ import annotations

import datetime
import os
import zipfile

import pytest
from table_helpers import data_dir
from pyspark.sql import types as T


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def _zip(path, members):
    with zipfile.ZipFile(path, "w", compression=zipfile.ZIP_DEFLATED) as z:
        for name, text in members.items():
            z.writestr(name, text)
    return path


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_table_scan_reads_catalog_table(spark, scale):
    from table_helpers import assert_matches_sql

    from paddock.sources.tables import RESULTS_SCAN_SQL, results_scan_job

    folder = data_dir(scale)
    assert_matches_sql(results_scan_job(spark, folder), folder, RESULTS_SCAN_SQL)
