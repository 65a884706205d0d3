"""Recovery from failed writes, exact exports, strict payloads and instants outside UTC."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from churnwise.operators import features
from churnwise.sources.files import read_csv_export, read_current_version, write_csv_export, write_new_version


def test_a_version_can_be_written_after_a_failed_write(spark, tmp_path):
    root, rows = f"{tmp_path}/table", spark.range(3)
    write_new_version(spark, rows, root)
    with pytest.raises(Exception, match="made to fail"):
        write_new_version(spark, rows.select(F.raise_error(F.lit("made to fail")).cast("bigint").alias("id")), root)
    assert read_current_version(spark, root, rows.schema).count() == 3
    write_new_version(spark, spark.range(5), root)
    assert read_current_version(spark, root, rows.schema).count() == 5


def test_csv_exports_keep_white_space(spark, tmp_path):
    rows = spark.createDataFrame([(1, " Pro"), (2, "EAST  "), (3, "\tbasic")], "id int, plan string")
    write_csv_export(rows, f"{tmp_path}/csv")
    assert sorted(read_csv_export(spark, f"{tmp_path}/csv", rows.schema).collect()) == sorted(rows.collect())
