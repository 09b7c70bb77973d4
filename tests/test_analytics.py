"""Analyses checked against exact or brute-force answers."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Observation
from pyspark.sql import functions as F

from builders import facts
from testdata_paths import data_root
from oracle import duckdb_rows
from retentio.operators import analytics, clusters, model, ordering
from retentio.plans import analyses
from retentio.sources.tables import call_facts


def test_distinct_contract_estimates_within_five_percent(spark, tables):
    est = {(r.distributor, r.month): r.contracts for r in analytics.approx_distinct_contracts(call_facts(spark, tables))
           .collect()}
    _, exact = duckdb_rows(analyses.EXACT_DISTINCT_CONTRACTS_SQL, tables)
    assert len(exact) == len(est)
    for distributor, month, _, contracts, _ in exact:
        assert abs(est[(distributor, month)] - contracts) <= 0.05 * contracts, (distributor, month)


def test_tenure_quantiles_within_rank_error(spark, tables):
    got = {r.distributor: r for r in analytics.tenure_quantiles(call_facts(spark, tables)).collect()}
    _, ages = duckdb_rows(analyses.POLICY_AGES_SQL, tables)
    by = {}
    for d, a in ages:
        by.setdefault(d, []).append(a)
    assert set(by) == set(got)
    for d, values in by.items():
        values.sort()
        n = len(values)
        assert got[d].calls == n
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            v = getattr(got[d], name)
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (d, name)


def test_global_positions_match_a_sort(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") % 97).alias("calls"), F.format_string("name-%05d", F.col("id")).alias("name"))
    ranked = ordering.with_global_position(df, [F.col("calls").desc(), F.col("name").asc()])
    got = [r.name for r in ranked.orderBy("position").collect()]
    want = [r.name for r in df.orderBy(F.col("calls").desc(), F.col("name").asc()).collect()]
    assert got == want
    assert sorted(r.position for r in ranked.collect()) == list(range(1, 5001))


def test_insurer_clusters_of_made_up_spellings(spark):
    groups = [
        {"SEGUROS ALFA", "ALFA", "ALFAS", "ALFA COLOMBIA", "ALFFA"},
        {"SURA", "SURA COLOMBIA", "Seguros Surá"},  # shares only COLOMBIA with ALFA COLOMBIA
        {"GNP", "GNP SEGUROS"}, {"GMP"},  # three letters are too few for a typo
        {"PROEXEQUIAL", "PROEXEQIAL", "PROEXEQIUAL"},
        {"SEGUROS"}, {"LA"},
    ]
    rows = [dict(insurer_key=n) for g in groups for n in sorted(g)]
    out = {r.insurer_key: r for r in clusters.insurer_name_clusters(facts(spark, [*rows, dict(insurer_key="ALFA"), dict()])).collect()}
    got = {}
    for name, r in out.items():
        got.setdefault(r.cluster, set()).add(name)
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, groups))
    assert out["ALFFA"].cluster == "ALFA" and out["ALFFA"].cluster_calls == 6


def test_a_long_chain_of_spellings_is_one_cluster(spark):
    letters, chain = list("A" * 60), []
    for to in "BCDE":
        for i in range(60):
            letters[i] = to
            chain.append("".join(letters))
    out = clusters.insurer_name_clusters(facts(spark, [dict(insurer_key=n) for n in chain])).collect()
    assert {r.spellings for r in out} == {240}


def test_outcome_model_held_out_auc(spark):
    f = call_facts(spark, os.path.join(data_root(), "sf0.01"))
    fitted = model.fit(f)
    scored = model.score(fitted, f, keep_label=True)
    assert scored.filter((F.col("p_retained") < 0) | (F.col("p_retained") > 1)).count() == 0
    assert model.area_under_roc(scored) >= 0.65


def test_outcome_model_scores_after_rows_were_observed(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).write.format("noop").mode("overwrite").save()
    assert seen.get["rows"] == 3
    calls = [dict(status_key=status, insurer_key=insurer, executed_on=dt.date(2026, month, 1))
             for month in (5, 8) for status, insurer in (("RETENIDO", "ALFA"), ("CANCELADO", "BETA"))]
    scored = {r.call_id: r.p_retained for r in model.retention_outcome_model(facts(spark, calls)).collect()}
    assert len(scored) == 2 and scored[min(scored)] > 0.5 > scored[max(scored)]


def test_group_positions_with_a_hot_group(spark):
    # One group holds most rows, as a hot key would; positions must still follow the order inside each group.
    df = spark.range(0, 3000, numPartitions=6).select(
        F.when(F.col("id") % 10 < 8, F.lit("hot")).otherwise(F.format_string("g%d", F.col("id") % 3)).alias("grp"),
        F.format_string("v%05d", F.col("id")).alias("value"))
    got = {(r.grp, r.value): r.position
           for r in ordering.with_group_position(df, "grp", [F.col("value").asc()]).collect()}
    rows = sorted((r.grp, r.value) for r in df.collect())
    want, counter = {}, {}
    for grp, value in rows:
        counter[grp] = counter.get(grp, 0) + 1
        want[(grp, value)] = counter[grp]
    assert got == want
