"""Tests for site report output and site lookups."""

import csv

import pyarrow.parquet as pq
import pytest

from mastbook.plans.cells.network import read_object_dictionary
from mastbook.sources.tables import ParquetSource
from tests.sketch import SourceTablesBuilder
from tests.support import to_multiset, settings, write_tables


def test_typical_site_selects_small_fraction_of_dictionary(spark, sample):
    source = ParquetSource(spark, sample)
    assert (
        0
        < read_object_dictionary(source, ["KV41207C"]).count()
        < read_object_dictionary(source).count() / 50
    )


def test_large_site_lookup_excludes_stations_of_other_sites(spark, tmp_path):
    net = SourceTablesBuilder()
    for station_id in range(1_500):
        net.cell(f"{station_id}-1", "CROWDED" if station_id < 1_200 else "OTHER")
    objects_df = read_object_dictionary(
        ParquetSource(spark, write_tables(tmp_path, net.tables)), ["CROWDED"]
    )
    assert {row.co_dn.split("/")[0] for row in objects_df.collect()} == {
        f"MRBTS-{station_id}" for station_id in range(1_200)
    }
