"""The claim model, fleet history, hidden counters, stored scorer and driving change against plain recomputations."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from ladderfill import specs
from ladderfill.operators.poisson import fit_poisson
from ladderfill.plans import archives, evaluation, hidden, portfolio, scorer
from ladderfill.plans.fleet import cleaned_fleet, current_fleet, load_target_fleet
from ladderfill.plans.merges import FLEET_KEYS, FleetHistory, fleet_version_history
from ladderfill.sources.readers import read_fleet_months, read_target_fleet
from ladderfill.sources.schemas import FLEET_MEASURES


def poisson_by_numpy(x, y, exposure):
    """Estimates and standard errors by Newton steps over all rows in memory, on scaled features."""
    scale = np.abs(x).max(0)
    x, beta = x / scale, np.zeros(x.shape[1])
    beta[0] = np.log(y.sum() / exposure.sum())
    for _ in range(60):
        mu = exposure * np.exp(x @ beta)
        beta = beta + np.linalg.solve((x.T * mu) @ x, x.T @ (y - mu))
    mu = exposure * np.exp(x @ beta)
    return beta / scale, np.sqrt(np.diag(np.linalg.inv((x.T * mu) @ x))) / scale


def test_poisson_fit_matches_numpy(spark):
    rng = np.random.default_rng(5)
    a, b, exposure = rng.gamma(2, 30, 500), rng.normal(1e4, 3, 500), rng.random(500) + 0.1
    y = rng.poisson(exposure * np.exp(-1 + 0.01 * a + 0.2 * (b - 1e4)))
    rows = spark.createDataFrame([tuple(map(float, r[:3])) + (int(r[3]),) for r in zip(a, b, exposure, y)], "a double, b double, e double, y long")
    fit = fit_poisson(rows, ["a", "b"], "y", "e")
    estimates, errors = poisson_by_numpy(np.stack([np.ones(500), a, b - 1e4], 1), y, exposure)
    assert (fit.n, fit.events) == (500, y.sum())
    assert fit.estimates[1:] == pytest.approx(estimates[1:], rel=1e-6)
    assert fit.std_errors[1:] == pytest.approx(errors[1:], rel=1e-6)
    assert fit.estimates[0] == pytest.approx(estimates[0] - 1e4 * estimates[2], rel=1e-6)


@pytest.mark.parametrize("rows", [
    [(1.0, 2.0, 0), (2.0, 1.0, 0), (3.0, 5.0, 0), (4.0, 4.0, 0)],    # no events
    [(1.0, 2.0, 1), (2.0, 4.0, 0), (3.0, 6.0, 2), (4.0, 8.0, 1)],    # one feature repeats the other
    [(0.0, 2.0, 1), (0.0, 1.0, 2), (0.0, 5.0, 1), (1.0, 4.0, 0)],    # the first feature marks a row without events
    [(1.0, 2.0, 1)], []])
def test_poisson_without_a_single_maximum(spark, rows):
    fit = fit_poisson(spark.createDataFrame([(*r, 1.0) for r in rows], "a double, b double, y long, e double"), ["a", "b"], "y", "e")
    assert (fit.n, fit.events) == (len(rows), sum(r[2] for r in rows))
    assert set(fit.estimates) == set(fit.std_errors) == {None}


def test_claim_model_and_its_check(spark, small_dir, tmp_path):
    rows = list({(r.archive, *[r[c] for c in archives.ARCHIVE_COLUMNS]): r for r in archives.enriched_archives(spark, small_dir).collect()}.values())
    columns = list(portfolio.CLAIM_FEATURES.values())
    rows = [r for r in rows if (r.exposure or 0) > 0 and (r.at_fault_bipd_all_cnt or 0) >= 0 and r.at_fault_bipd_all_cnt is not None
            and all(r[c] is not None for c in columns)]
    path = str(tmp_path / "claims")
    got = {r.term: r for r in portfolio.claim_frequency_model(spark, small_dir, path).collect()}
    stored = spark.read.parquet(path).orderBy("position").collect()
    assert [r.term for r in stored] == ["intercept", *portfolio.CLAIM_FEATURES]

    def table(flag):
        own = [r for r in rows if r.train_flag == flag]
        return (np.array([[1.0, *[r[c] for c in columns]] for r in own]), np.array([r.at_fault_bipd_all_cnt for r in own]),
                np.array([r.exposure for r in own]))

    x, y, exposure = table(1)
    assert {(r.n_rows, r.claims) for r in got.values()} == {(len(y), y.sum())}
    estimates, errors = poisson_by_numpy(x, y, exposure)
    assert [r.estimate for r in stored] == pytest.approx(estimates, rel=1e-5, abs=1e-8)
    assert [r.std_error for r in stored] == pytest.approx(errors, rel=1e-5)
    x, y, exposure = table(0)
    check = spark.read.parquet(f"{path}_check").first()
    assert (check.n_rows, check.claims) == (len(y), y.sum())
    assert check.modelled_claims == pytest.approx((exposure * np.exp(x @ estimates)).sum(), rel=1e-5)


def keyed(df):
    return sorted(map(tuple, df.select(*FLEET_KEYS, *FLEET_MEASURES).collect()), key=str)


def test_history_shows_the_fleet_of_any_time(spark, small_dir, tmp_path):
    raw = read_fleet_months(spark, small_dir)
    store = FleetHistory(spark, str(tmp_path / "history"))
    middle = dt.datetime(2026, 7, 2)
    for batch in (raw.filter(F.col("received_at") > F.lit(middle)), raw.filter(F.col("received_at") <= F.lit(middle)), raw.limit(50)):
        store.apply(batch)
    assert sorted(map(tuple, store.read().collect()), key=str) == sorted(map(tuple, fleet_version_history(spark, small_dir).collect()), key=str)
    for time in (dt.datetime(2026, 6, 3, 12), middle, dt.datetime(2030, 1, 1)):
        assert keyed(store.as_of(time)) == keyed(current_fleet(raw.filter(F.col("received_at") <= F.lit(time))))


def test_a_delivery_that_disagrees_ends_the_version_before(spark, small_dir, tmp_path):
    days = [dt.datetime(2026, 6, d) for d in (1, 2, 3)]
    schema = read_fleet_months(spark, small_dir).schema
    rows = [{"vehicle_id": 1, "fleet_month": dt.date(2026, 5, 1), "received_at": at, "MetersDistanceTraveled": meters}
            for at, meters in ((days[0], 1.0), (days[0], 1.0), (days[1], 2.0), (days[1], None), (days[2], 1.0))]
    store = FleetHistory(spark, str(tmp_path / "history"))
    for r in reversed(rows):
        store.apply(spark.createDataFrame([tuple(r.get(f.name) for f in schema)], schema))
    got = [(r.valid_from, r.valid_to, r.MetersDistanceTraveled) for r in store.read().orderBy("valid_from").collect()]
    assert got == [(days[0], days[1], 1.0), (days[2], None, 1.0)]


def test_hidden_counters_from_their_neighbours(spark, small_dir):
    got = {(r.target, r.cohort): r for r in hidden.hidden_threshold_check(spark, small_dir).collect()}
    assert len(got) == 12
    fleet = cleaned_fleet(spark, small_dir).collect()
    spring = [r for r in archives.with_rates(archives.load_archives(spark, small_dir)).collect()
              if r.archive == "spring" and r[archives.KM] is not None and 100 < r[archives.KM] < 10000]
    for kind in specs.KINDS:
        for level, neighbours in hidden.HIDDEN_LEVELS.items():
            def usable(rows, name):
                rows = [[r[name(kind, lv)] for lv in (*neighbours, level)] for r in rows]
                return np.array([r for r in rows if None not in r and r[0] > 0 and r[0] != r[1]])

            train = usable([r for r in fleet if r.split == "train"], specs.rate_name)
            line = np.linalg.lstsq(np.c_[np.ones(len(train)), train[:, :2]], train[:, 2], rcond=None)[0]
            for cohort, rows in (("holdout", usable([r for r in fleet if r.split == "test"], specs.rate_name)),
                                 ("spring", usable(spring, specs.archive_rate_name))):
                error = rows[:, 2] - line[0] - rows[:, :2] @ line[1:]
                r = got[f"{kind}_ge{level}", cohort]
                assert (r.n, r.mse, r.mae) == (len(rows), pytest.approx((error ** 2).mean()), pytest.approx(np.abs(error).mean()))


def test_hidden_counters_without_a_fleet(spark, small_dir, tmp_path):
    read_fleet_months(spark, small_dir).limit(0).write.parquet(str(tmp_path / "fleet_months.parquet"))
    for name in ("archive_spring", "archive_autumn"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    got = hidden.hidden_threshold_check(spark, str(tmp_path)).collect()
    assert len(got) == 12 and {(r.n, r.mse) for r in got} == {(0, None)}


def test_stored_scorer_gives_the_same_rows(spark, small_dir, tmp_path):
    path = str(tmp_path / "scorer")
    got = {(r.vehicle_id, r.target): r for r in scorer.score_second_fleet(spark, small_dir, path).collect()}
    models = evaluation.deployed_models(spark, small_dir)
    raw = read_target_fleet(spark, small_dir)
    assert sorted(map(str, scorer.fleet_scorer(models).transform(raw).collect())) == sorted(map(str, got.values()))
    assert len(got) == 6 * raw.count()
    with pytest.raises(Exception, match="already exists"):
        scorer.save_scorer(scorer.fleet_scorer(models), path)
    scorer.save_scorer(scorer.fleet_scorer(models), path, overwrite=True)
    assert PipelineModel.load(path).transform(raw.limit(5)).count() == 30
    for r in load_target_fleet(spark, small_dir).collect():
        for t in specs.THRESHOLD_TARGETS:
            own, hi, lo = got[r.vehicle_id, t.name], r[t.hi], r[t.lo]
            if hi is None or hi < 0:
                assert (own.regime, own.estimate_total) == ("invalid", None)
                continue
            segment = next(s for s in models[t.name].segments if s.segment == ("small" if r[t.split_feature] <= s.cut else "large"))
            p = segment.intercept + sum(c * r[f] for c, f in zip(segment.coefficients, segment.features))
            rate = 0.0 if hi == 0 else hi if hi == lo else lo if p < lo else hi if p > hi else p
            assert own.estimate_total == pytest.approx(rate * r.km / 1000)
        for t in specs.SPEEDING_TARGETS:
            own, model = got[r.vehicle_id, t.name], models[t.name].segments[0]
            values = [r[f] for f in model.features]
            expected = None if None in values else (model.intercept + sum(c * v for c, v in zip(model.coefficients, values))) * r.km
            assert own.estimate_total == (None if expected is None else pytest.approx(expected)) and own.regime is None


def test_driving_change_of_vehicles_in_both_archives(spark, small_dir):
    rows = {}
    for r in archives.enriched_archives(spark, small_dir).collect():
        vin = r.vin.strip().upper()
        rows[(r.archive, vin, *[r[c] for c in archives.ARCHIVE_COLUMNS if c != "vin"])] = r
    sums, seen = defaultdict(lambda: [0.0, 0.0]), defaultdict(set)
    for (archive, vin, *_), r in rows.items():
        if vin != specs.PLACEHOLDER_VIN:
            seen[vin].add(archive)
            for target, column in archives.TOTAL_COLUMNS.items():
                if (r[archives.KM] or 0) > 0 and r[column] is not None:
                    sums[archive, vin, target][0] += r[archives.KM]
                    sums[archive, vin, target][1] += r[column] * (1000 if target in archives.ESTIMATE_COLUMNS else 1)
    got = portfolio.driving_change_by_vehicle(spark, small_dir).collect()
    assert {(r.vin_key, r.target) for r in got} == {(v, t) for v, a in seen.items() if len(a) == 2 for t in archives.TOTAL_COLUMNS}
    assert len(got) > 0
    for r in got:
        rates = []
        for archive in ("spring", "autumn"):
            km, total = sums[archive, r.vin_key, r.target]
            rates.append(total / km if km else None)
            assert r[f"{archive}_km"] == pytest.approx(km)
            assert r[f"{archive}_rate"] == (None if not km else pytest.approx(rates[-1]))
        assert r.change == (None if None in rates else pytest.approx(rates[1] - rates[0], abs=1e-9))
