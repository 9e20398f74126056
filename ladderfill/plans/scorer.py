"""The whole scoring sequence as one stored pipeline: raw counters in, restored totals out.

A scoring job needs only the pipeline's location.  Rates, rules, models and clamping are its stages, so no
job can pair new models with old rules.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderfill import specs
from ladderfill.functions import columns as C
from ladderfill.operators.models import SegmentModel, TargetModel
from ladderfill.operators.piecewise import StoredModel, ThresholdImputerModel
from ladderfill.plans.evaluation import deployed_models
from ladderfill.plans.fleet import with_target_fleet_rates, zero_filled
from ladderfill.sources.readers import read_target_fleet
from ladderfill.sources.storage import new_run_dir

RECORDED = {t.name: t.fleet_counter for t in specs.THRESHOLD_TARGETS} | {t.name: t.counter75 for t in specs.SPEEDING_TARGETS}


class FleetRates(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Raw counters of the second fleet to rates and features; missing numbers count as 0."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_target_fleet_rates(zero_filled(dataset), keep=list(RECORDED.values()))


class SpeedingImputerModel(StoredModel):
    """Appends the unclamped rate of one 75 mph counter as ``<target>_estimate``."""

    def __init__(self, model: TargetModel | None = None):
        super().__init__()
        if model is not None:  # a reader makes an empty model and then sets its parameter
            self._keep(target=model.target, segments=[asdict(s) for s in model.segments])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        model = TargetModel(self._kept("target"), tuple(SegmentModel(**s) for s in self._kept("segments")))
        return dataset.withColumn(f"{model.target}_estimate", model.predict_col())


class RestoredTotals(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """One row per vehicle and target: the estimated total next to the recorded one."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        structs = []
        for name, counter in RECORDED.items():
            threshold = name in specs.THRESHOLD_BY_NAME
            structs.append(F.struct(
                F.lit(name).alias("target"), (F.col(f"{name}_regime") if threshold else F.lit(None).cast("string")).alias("regime"),
                C.to_total(f"{name}_estimate", "km", 1000 if threshold else 1).alias("estimate_total"),
                F.col(counter).cast("double").alias("recorded_total")))
        return dataset.select("vehicle_id", C.rows_of(structs))


def fleet_scorer(models: Mapping[str, TargetModel]) -> PipelineModel:
    """The scoring sequence with these models, ready to be saved."""
    return PipelineModel([FleetRates(), *[ThresholdImputerModel(t, models[t.name]) for t in specs.THRESHOLD_TARGETS],
                          *[SpeedingImputerModel(models[t.name]) for t in specs.SPEEDING_TARGETS], RestoredTotals()])


def save_scorer(scorer: PipelineModel, path: str, overwrite: bool = False) -> None:
    """Store a scorer; one that is already at ``path`` stays, and the job fails, unless ``overwrite`` is set."""
    writer = scorer.write()
    (writer.overwrite() if overwrite else writer).save(path)


def score_second_fleet(spark: SparkSession, base_dir: str, path: str | None = None, overwrite: bool = False) -> DataFrame:
    """Store the scorer with the deployed models at ``path``, load it from there and score the second fleet."""
    path = path or f"{new_run_dir(spark, 'fleet-scorer')}/scorer"
    save_scorer(fleet_scorer(deployed_models(spark, base_dir)), path, overwrite)
    return PipelineModel.load(path).transform(read_target_fleet(spark, base_dir))
