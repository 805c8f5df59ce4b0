"""Re-runs after inputs changed, complete sweep results, file sizing and order-free snapshots."""

import datetime as dt
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
from candela.sources.tables import save_table


def test_a_large_partition_is_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(200_000).selectExpr("id", "uuid() AS filler", "IF(id < 10, 'small', 'large') AS day").repartition(8)
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "512k")
    try:
        save_table(rows, str(tmp_path / "t"), ["day"])
    finally:
        spark.conf.set(key, before)
    assert len(list((tmp_path / "t" / "day=large").glob("*.parquet"))) > 4
    assert len(list((tmp_path / "t" / "day=small").glob("*.parquet"))) == 1
    assert spark.read.parquet(str(tmp_path / "t")).count() == 200_000
