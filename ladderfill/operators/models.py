"""Imputation models as data: one row per target and segment, compiled into Column expressions.

A model table has the columns of ``IMPUTATION_MODELS_SCHEMA``: the target, its segment, the split
feature and cut that route a row to the segment, and the intercept and coefficients over named
features.  Scoring never joins the model table to the data: its few rows are read once on the
driver (a few per target) and turned into one ``CASE`` expression per target, so scoring
is a narrow projection that also runs on a stream.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderfill.functions.columns import LARGE, MEDIUM, SMALL, linear, segment
from ladderfill.sources.schemas import IMPUTATION_MODELS_SCHEMA

MODEL_COLUMNS = [f.name for f in IMPUTATION_MODELS_SCHEMA.fields]


@dataclass(frozen=True)
class SegmentModel:
    segment: str
    split_feature: str | None
    cut: float | None
    intercept: float | None
    features: tuple[str, ...]
    coefficients: tuple[float | None, ...]


@dataclass(frozen=True)
class TargetModel:
    target: str
    segments: tuple[SegmentModel, ...]

    def _by_name(self) -> dict[str, SegmentModel]:
        return {s.segment: s for s in self.segments}

    @property
    def segmented(self) -> bool:
        return not (len(self.segments) == 1 and self.segments[0].split_feature is None)

    @property
    def split_feature(self) -> str | None:
        return self.segments[0].split_feature

    @property
    def cuts(self) -> list[float]:
        segs = self._by_name()
        if MEDIUM in segs:
            return [segs[SMALL].cut, segs[MEDIUM].cut]
        return [self.segments[0].cut]

    def segment_col(self, cols: Mapping[str, Column] | None = None) -> Column:
        """The segment a row falls in; the literal segment name for an unsegmented model."""
        if not self.segmented:
            return F.lit(self.segments[0].segment)
        x = _resolve(self.split_feature, cols)
        return segment(x, self.cuts)

    def with_split_feature(self, feature: str) -> "TargetModel":
        """The same model routed by another feature, for example to reproduce a scoring job that
        segmented braking 4.72 on its 5.0 rate although the model was fitted on the 4.5 rate."""
        return TargetModel(self.target, tuple(
            SegmentModel(s.segment, feature if s.split_feature is not None else None, s.cut, s.intercept,
                         s.features, s.coefficients) for s in self.segments))

    def segment_lines(self, cols: Mapping[str, Column] | None = None) -> dict[str, Column]:
        """Each segment's linear prediction, evaluated for every row."""
        return {s.segment: linear(s.intercept, s.coefficients, [_resolve(f, cols) for f in s.features])
                for s in self.segments}

    def predict_col(self, cols: Mapping[str, Column] | None = None, seg: Column | None = None) -> Column:
        """Unclamped prediction of the row's segment model."""
        if not self.segmented:
            s = self.segments[0]
            return linear(s.intercept, s.coefficients, [_resolve(f, cols) for f in s.features])
        seg = self.segment_col(cols) if seg is None else seg
        out = None
        for s in self.segments:
            lin = linear(s.intercept, s.coefficients, [_resolve(f, cols) for f in s.features])
            out = F.when(seg == F.lit(s.segment), lin) if out is None else out.when(seg == F.lit(s.segment), lin)
        return out


def _resolve(name: str, cols: Mapping[str, Column] | None) -> Column:
    if cols is not None and name in cols:
        return cols[name]
    return F.col(name)


def compile_models(models: DataFrame) -> dict[str, TargetModel]:
    """Read a model table into per-target scoring models."""
    rows = models.select(*MODEL_COLUMNS).collect()
    grouped: dict[str, list[SegmentModel]] = {}
    for r in rows:
        grouped.setdefault(r["target"], []).append(SegmentModel(
            segment=r["segment"], split_feature=r["split_feature"],
            cut=None if r["cut"] is None or r["cut"] != r["cut"] else float(r["cut"]),
            intercept=None if r["intercept"] is None else float(r["intercept"]), features=tuple(r["features"]),
            coefficients=tuple(None if c is None else float(c) for c in r["coefficients"])))
    order = {SMALL: 0, MEDIUM: 1, LARGE: 2}
    return {t: TargetModel(t, tuple(sorted(segs, key=lambda s: order.get(s.segment, 3))))
            for t, segs in grouped.items()}


def model_rows(target: str, segment_name: str, split_feature: str | None, cut: float | None,
               intercept: float | None, features: Sequence[str], coefficients: Sequence[float | None]) -> tuple:
    return (f"{target}/{segment_name}", target, segment_name, split_feature,
            None if cut is None else float(cut), intercept, list(features), list(coefficients))


def models_frame(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), IMPUTATION_MODELS_SCHEMA)


def save_models(models: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store a model table with one folder per target (``target=<name>``), routing included."""
    models.select(*MODEL_COLUMNS).write.mode(mode).partitionBy("target").parquet(path)


def load_models(spark: SparkSession, path: str) -> DataFrame:
    """Load stored models back with the model table's columns and order."""
    return spark.read.schema(IMPUTATION_MODELS_SCHEMA).parquet(path).select(*MODEL_COLUMNS)
