"""The finish-order model is scored on held-out later seasons against grid order."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from paddock.plans import jobs, model
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_model_not_worse_than_grid_order(spark, scale):
    state = jobs.feed(spark, data_dir(scale))
    predicted = model.finish_position_model(state)
    rows = model.features(state).where(F.col("race_year") >= 2016)
    grid = rows.withColumn(
        "grid_order",
        F.row_number().over(Window.partitionBy("race_id").orderBy("grid_slot", "result_id")),
    )
    joined = grid.join(predicted, ["result_id", "race_id"])
    assert joined.count() == rows.count() == predicted.count()
    mae = joined.agg(
        F.avg(F.abs(F.col("predicted_order") - F.col("label"))).alias("model"),
        F.avg(F.abs(F.col("grid_order") - F.col("label"))).alias("grid"),
    ).first()
    assert mae.model <= mae.grid + 1e-9
    per_race = predicted.groupBy("race_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("predicted_order").alias("top")
    )
    assert per_race.where("n != top").count() == 0
