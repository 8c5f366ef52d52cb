"""Large batches are read and compared once, and only touched partitions are read back."""

from pyspark.sql import functions as F
from paddock.plans import reports
from paddock.plans.ingest import Batch
from paddock.plans.state import FeedState
from paddock.sources.readers import DropTables
from tests import golden

LAP = "raceId long, driverId long, lap int, position string, time string, milliseconds int, file_date string"


def counted(spark, df, column):
    """The rows with a column that counts how often it is computed, and the counter."""
    reads = spark.sparkContext.accumulator(0)

    @F.udf(df.schema[column].dataType)
    def value(x):
        reads.add(1)
        return x

    return df.withColumn(column, value(column)), reads


def test_recorded_laps_need_no_distinct_count(spark, tmp_path):
    feed = FeedState(spark, DropTables.in_folder(spark, golden.write_feed(spark, str(tmp_path / "raw"))))
    plan = reports.results_lap_consistency(feed)._jdf.queryExecution().optimizedPlan().toString()
    assert "count(distinct" not in plan and "count(lap" in plan
