import os

import pytest

from tillroll.sources.tables import read_if_written


def test_only_a_missing_table_counts_as_nothing_written(spark, scratch):
    assert read_if_written(spark, f"{scratch}/none") is None
    broken = f"{scratch}/broken"
    os.makedirs(broken)
    with open(f"{broken}/part-0.parquet", "wb") as file:
        file.write(b"made up for the test: not a Parquet file")
    with pytest.raises(Exception):
        read_if_written(spark, broken).count()
