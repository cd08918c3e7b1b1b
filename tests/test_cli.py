"""The command line runs a publishing job end to end."""

from pyspark.sql import functions as F

from rulecast.__main__ import main
from rulecast.plans import enrichment

from .compare import spark_rows


def test_publish_from_the_command_line(spark, sf001, scratch):
    main(["publish-consumer-view", "--local", "--input", sf001, "--output", f"{scratch}/cv", "--dt", "20261206"])
    table = spark.read.parquet(f"{scratch}/cv").withColumn("dt", F.col("dt").cast("string"))
    want = enrichment.consumer_view(spark, sf001, "20261206")
    assert spark_rows(table.select(*want.columns)) == spark_rows(want)
