"""Files that jobs hand on."""

import os

from pyspark.sql import functions as F

from bidsmith.sources import files


def test_csv_is_compressed(spark, tmp_path):
    table = spark.range(2000).select(F.lit('{"v": [1, "a, b"]}').alias("text"), "id")
    files.write_csv(table, str(tmp_path / "t"))
    assert sum(f.stat().st_size for f in (tmp_path / "t").iterdir() if not f.name.startswith(".")) < 20_000
    assert files.read_csv(spark, str(tmp_path / "t"), table.schema).exceptAll(table).count() == 0
    assert any(n.endswith(".gz") for n in os.listdir(tmp_path / "t"))
