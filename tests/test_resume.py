"""A stopped landing stream goes on in another application."""

import os
import subprocess
import sys
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from compare import tables_dir

APPLICATION = """
import sys
from pyspark.sql import SparkSession
from bidsmith.plans.stream_jobs import land_auction_events
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.shuffle.partitions", "2").config("spark.checkpoint.dir", sys.argv[2]).getOrCreate())
print("landed", land_auction_events(spark, sys.argv[1]).select("topic", "partition", "offset").distinct().count())
"""


def test_second_application_resumes(spark):
    folder = tempfile.mkdtemp(prefix="resume-")
    messages = spark.read.parquet(f"{tables_dir()}/auction_messages.parquet").where("partition < 2 AND timestamp < '2026-11-02'")
    env = os.environ | {"PYTHONPATH": str(Path(__file__).resolve().parents[1])}
    landed = []
    for part in (0, 1):
        messages.where(F.col("partition") == part).coalesce(1).write.mode("append").parquet(f"{folder}/tables/auction_messages.parquet")
        run = subprocess.run([sys.executable, "-c", APPLICATION, f"{folder}/tables", f"{folder}/shared"], env=env, capture_output=True, text=True)
        assert run.returncode == 0, run.stderr[-3000:]
        landed.append(int(run.stdout.split("landed ")[1]))
    assert 0 < landed[0] < landed[1] <= messages.count()
    table = spark.read.parquet(str(next(Path(f"{folder}/shared").glob("bidsmith/*/land_auction_events/landed"))))
    assert table.count() == landed[1]
    # The second application landed only what was new.
    assert {tuple(r) for r in table.select("partition", "batch").distinct().collect()} == {(0, 0), (1, 1)}
