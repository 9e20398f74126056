"""Plan shape of scoring, and stored models scoring like the model table."""

from ladderfill.operators.models import compile_models, load_models, save_models
from ladderfill.plans import archives
from ladderfill.sources.readers import read_imputation_models


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_is_a_narrow_projection(spark, small_dir):
    plan = _plan(archives.enriched_archives(spark, small_dir))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scoring_reads_only_the_columns_it_needs(spark, small_dir):
    df = archives.score_threshold_targets(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    scans = [line for line in plan.split("\n") if "ReadSchema" in line]
    assert scans
    for line in scans:
        schema = line.split("ReadSchema:")[1]
        assert "pctsecondsduration" not in schema and "idl" not in schema


def test_stored_models_score_the_same(spark, small_dir, tmp_path):
    table = read_imputation_models(spark, small_dir)
    path = str(tmp_path / "models")
    save_models(table, path)
    reloaded = load_models(spark, path)
    assert sorted(map(tuple, reloaded.collect()), key=str) == sorted(map(tuple, table.collect()), key=str)
    source = archives.load_archives(spark, small_dir)
    a = archives.enrich(source, compile_models(table)).drop("archive").collect()
    b = archives.enrich(source, compile_models(reloaded)).drop("archive").collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
