"""The failure model ranks later runs well, from what it learnt before them."""

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from pipewatch.plans import failure_model as M


def test_later_runs_are_ranked_well(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    later = M.labelled_runs(spark, tables).where(F.col("start_ts") >= F.lit(M.CUTOFF).cast("timestamp_ntz"))
    scored = M.run_failure_model(spark, tables).join(later, "run_event_id").cache()
    assert scored.count() == later.count()
    assert scored.where(~F.col("p_fail").between(0, 1)).isEmpty()
    assert BinaryClassificationEvaluator(rawPredictionCol="p_fail").evaluate(scored) >= 0.75
