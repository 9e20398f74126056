"""Estimator and model classes in the ``pyspark.ml`` style around the grouped least-squares fits.

``PiecewiseRegression`` fits one linear model per segment of a split column (one, two or three
segments, optionally with a feature list of its own per segment, optionally weighted) from one
aggregation; its model scores with a ``CASE`` over per-segment expressions.  ``ThresholdImputer``
fits a threshold target on a cleaned fleet and scores with the exact rules, the segment models
and clamping.  Both models can be stages of a saved ``PipelineModel``, and both turn into model-table rows
for scoring jobs that load all targets from one table.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ladderfill import specs
from ladderfill.functions import columns as C
from ladderfill.operators.least_squares import Fit, fit_groups
from ladderfill.operators.models import (
    SegmentModel,
    TargetModel,
    compile_models,
    load_models,
    model_rows,
    models_frame,
    save_models,
)

TERMS_SCHEMA = T.StructType([
    T.StructField("segment", T.StringType()), T.StructField("term", T.StringType()),
    T.StructField("estimate", T.DoubleType()), T.StructField("std_error", T.DoubleType()),
    T.StructField("t", T.DoubleType()), T.StructField("p_value", T.DoubleType()),
    T.StructField("n_rows", T.LongType())])


def _segment_names(cuts: Sequence[float]) -> list[str]:
    return {0: ["all"], 1: [C.SMALL, C.LARGE], 2: [C.SMALL, C.MEDIUM, C.LARGE]}[len(cuts)]


class StoredModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A model that keeps all it was fitted to in one text parameter, so that it is saved and read like any stage."""

    fitted = Param(Params._dummy(), "fitted", "what the model was fitted to, as JSON", TypeConverters.toString)

    def _keep(self, **values) -> None:
        self._set(fitted=json.dumps(values))

    def _kept(self, name: str):
        return json.loads(self.getOrDefault(self.fitted))[name]


class PiecewiseRegressionModel(StoredModel):
    """Per-segment linear models; ``transform`` appends ``segment`` and the unclamped prediction."""

    def __init__(self, target: str | None = None, split_col: str | None = None, cuts: Sequence[float] = (),
                 fits: Mapping[str, Fit] | None = None, features: Mapping[str, Sequence[str]] | None = None,
                 prediction_col: str = "prediction"):
        super().__init__()
        if target is not None:  # a reader makes an empty model and then sets its parameter
            self._keep(target=target, split_col=split_col, cuts=list(cuts), prediction_col=prediction_col,
                       fits={name: asdict(f) for name, f in fits.items()}, features={n: list(f) for n, f in features.items()})

    @property
    def target(self) -> str:
        return self._kept("target")

    @property
    def cuts(self) -> list[float]:
        return self._kept("cuts")

    @property
    def fits(self) -> dict[str, Fit]:
        return {name: Fit(**f) for name, f in self._kept("fits").items()}

    @property
    def features(self) -> dict[str, list[str]]:
        return self._kept("features")

    def to_target_model(self) -> TargetModel:
        segs, cuts, fits, features = [], self.cuts, self.fits, self.features
        for i, name in enumerate(_segment_names(cuts)):
            f = fits.get(name)
            ok = f is not None and f.ok
            cut = None if name == "all" else float(cuts[min(i, len(cuts) - 1)])
            segs.append(SegmentModel(name, self._kept("split_col"), cut, f.intercept if ok else None,
                                     tuple(features[name]),
                                     tuple(f.coefficients) if ok else tuple([None] * len(features[name]))))
        return TargetModel(self.target, tuple(segs))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        model = self.to_target_model()
        seg = model.segment_col()
        staged = dataset.withColumn("segment", seg)
        return staged.withColumn(self._kept("prediction_col"), model.predict_col(seg=F.col("segment")))

    def terms(self, spark: SparkSession) -> DataFrame:
        """Estimate, standard error, t and two-sided p-value of every term, intercept first."""
        rows, fits, features = [], self.fits, self.features
        for name in _segment_names(self.cuts):
            f = fits.get(name)
            for i, term in enumerate(["intercept", *features[name]]):
                if f is None or not f.ok:
                    rows.append((name, term, None, None, None, None, f.n if f else 0))
                    continue
                est = f.intercept if i == 0 else f.coefficients[i - 1]
                se = f.std_errors[i] if f.std_errors else None
                t = f.t_values[i] if f.t_values else None
                p = f.p_values[i] if f.p_values else None
                rows.append((name, term, est, se, t, p, f.n))
        return spark.createDataFrame(rows, TERMS_SCHEMA)

    def model_table(self, spark: SparkSession) -> DataFrame:
        tm = self.to_target_model()
        return models_frame(spark, [model_rows(self.target, s.segment, s.split_feature, s.cut, s.intercept,
                                               s.features, s.coefficients) for s in tm.segments])

    def save_table(self, path: str, mode: str = "errorifexists") -> None:
        """Store as a model table (features, split column and cuts included)."""
        save_models(self.model_table(SparkSession.getActiveSession()), path, mode)


class PiecewiseRegression(Estimator):
    """Least squares with an intercept, fitted separately on each side of one or two cuts.

    ``features`` is one list for every segment, or a mapping segment -> list.  Rows with a missing
    label, feature or (with ``weight_col``) weight are left out.  A segment with too few rows or a
    singular design gets no estimates and predicts null.
    """

    def __init__(self, features: Sequence[str] | Mapping[str, Sequence[str]], label_col: str,
                 split_col: str | None = None, cuts: Sequence[float] = (), weight_col: str | None = None,
                 target: str = "model", prediction_col: str = "prediction"):
        super().__init__()
        if bool(split_col) != bool(cuts):
            raise ValueError("give both split_col and cuts, or neither")
        self.split_col, self.cuts, self.label_col = split_col, list(cuts), label_col
        self.weight_col, self.target, self.prediction_col = weight_col, target, prediction_col
        names = _segment_names(self.cuts)
        if isinstance(features, Mapping):
            self.features = {n: list(features[n]) for n in names}
        else:
            self.features = {n: list(features) for n in names}

    def _fit(self, dataset: DataFrame) -> PiecewiseRegressionModel:
        all_terms = list(dict.fromkeys(t for fs in self.features.values() for t in fs))
        seg = C.segment(self.split_col, self.cuts) if self.cuts else F.lit("all")
        rows = dataset.select(seg.alias("_segment"), *[F.col(c).cast("double").alias(c) for c in all_terms],
                              F.col(self.label_col).cast("double").alias("_label"),
                              *([F.col(self.weight_col).cast("double").alias("_weight")] if self.weight_col else []))
        by_group = {(n,): fs for n, fs in self.features.items()}
        fits = fit_groups(rows, ["_segment"], all_terms, "_label",
                          weight="_weight" if self.weight_col else None, terms_by_group=by_group)
        return PiecewiseRegressionModel(self.target, self.split_col, self.cuts,
                                        {f.group[0]: f for f in fits}, self.features, self.prediction_col)


class ThresholdImputerModel(StoredModel):
    """Scores one threshold target: regime, segment, unclamped ``p`` and the clamped estimate."""

    def __init__(self, target: specs.ThresholdTarget | None = None, model: TargetModel | None = None, prefix: str | None = None):
        super().__init__()
        if target is not None:  # a reader makes an empty model and then sets its parameter
            self._keep(target=target.name, prefix=prefix or target.name, segments=[asdict(s) for s in model.segments])

    @property
    def spec(self) -> specs.ThresholdTarget:
        return specs.THRESHOLD_BY_NAME[self._kept("target")]

    @property
    def model(self) -> TargetModel:
        return TargetModel(self._kept("target"), tuple(SegmentModel(**s) for s in self._kept("segments")))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        t, pre, model = self.spec, self._kept("prefix"), self.model
        hi, lo = F.col(t.hi), F.col(t.lo)
        staged = dataset.select("*", C.regime(hi, lo).alias(f"{pre}_regime"),
                                model.segment_col().alias(f"_{pre}_seg"),
                                model.predict_col().alias(f"_{pre}_p"))
        model_row = F.col(f"{pre}_regime") == C.MODEL
        staged = staged.select("*", F.when(model_row, F.col(f"_{pre}_seg")).alias(f"{pre}_segment"),
                               F.when(model_row, F.col(f"_{pre}_p")).alias(f"{pre}_p"))
        out = staged.select("*", C.estimate(f"{pre}_regime", hi, lo, f"{pre}_p").alias(f"{pre}_estimate"))
        return out.drop(f"_{pre}_seg", f"_{pre}_p")

    def save_table(self, path: str, mode: str = "errorifexists") -> None:
        """Store as a model table, which :meth:`from_table` and every scoring job can load."""
        spark = SparkSession.getActiveSession()
        save_models(models_frame(spark, [model_rows(self.model.target, s.segment, s.split_feature, s.cut,
                                                    s.intercept, s.features, s.coefficients)
                                         for s in self.model.segments]), path, mode)

    @classmethod
    def from_table(cls, spark: SparkSession, path: str, target: str) -> "ThresholdImputerModel":
        return cls(specs.THRESHOLD_BY_NAME[target], compile_models(load_models(spark, path))[target])


class ThresholdImputer(Estimator):
    """Fits a threshold target's two-segment model on training-vehicle model rows of a cleaned fleet.

    The input has the neutral rate columns (``acc_ge35_per_1000km`` ...) and, with ``split_col``,
    a column that is ``train`` for the rows to fit on.
    """

    def __init__(self, target: str, split_col: str | None = "split", weight_col: str | None = None):
        super().__init__()
        self.spec = specs.THRESHOLD_BY_NAME[target]
        self.split_col, self.weight_col = split_col, weight_col

    def _fit(self, dataset: DataFrame) -> ThresholdImputerModel:
        t = self.spec
        rows = dataset.filter((C.regime(t.hi, t.lo) == C.MODEL) & F.col(t.label).isNotNull())
        if self.split_col:
            rows = rows.filter(F.col(self.split_col) == "train")
        est = PiecewiseRegression([t.hi, t.lo], t.label, t.split_feature, [t.cut],
                                  weight_col=self.weight_col, target=t.name)
        return ThresholdImputerModel(t, est.fit(rows).to_target_model())
