"""Tests for the targeting job's published outputs and resume behaviour."""

import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import pandas as pd
import pytest

from tests import brute_force
from tests.comparison import assert_matches_sql, run_sql
from tests.samples import TREES, write_leaves, write_parquet
from upliftspark.config import DEFAULT_RULES, FeatureRules, TargetingPolicy
from upliftspark.errors import InputError
from upliftspark.operators import targeting
from upliftspark.plans.resumable import ResumableTargeting
from upliftspark.plans.targeting import LIST_FOLDER, run_targeting
from upliftspark.queries import targeting_sql
from upliftspark.queries.common import compute_member_values
from upliftspark.sources.runs import current_run
from upliftspark.sources.schemas import SCORING_INPUTS

STAGES = ["write_features", "write_effects", "write_list"]


@pytest.fixture
def data(planted, tmp_path) -> Path:
    """Return a copy of the synthetic dataset that a test can modify."""
    return Path(shutil.copytree(planted, tmp_path / "data"))


def test_publishes_ranked_csv_list_and_uplift_curve(
    spark, planted, folder, as_on_a_cluster
):
    cost = 0.05
    model_path = f"{planted}/model_leaves.parquet"
    policy = TargetingPolicy(cost_per_member=cost)
    result = run_targeting(spark, planted, model_path, folder, policy=policy)

    ranked = run_sql(
        planted, f"{targeting_sql.RANKED_MEMBERS} ORDER BY rank"
    ).to_pandas()
    list_size = brute_force.find_knee(ranked.weighted_uplift - cost)
    run = current_run(spark, folder)
    part_files = sorted(Path(run.path(LIST_FOLDER)).glob("*.csv"))
    written = pd.concat(
        pd.read_csv(path, float_precision="round_trip") for path in part_files
    )
    assert len(part_files) > 1
    assert list(written.columns) == list(targeting.LIST_COLUMNS)
    assert written["rank"].tolist() == list(range(1, list_size + 1))
    assert written.member_id.tolist() == ranked.member_id[:list_size].tolist()
    assert set(result.collect()) == set(written.itertuples(index=False))

    curve = run.read_table("uplift_curve").orderBy("rank").toPandas()
    assert curve["rank"][curve.is_knee].tolist() == [list_size]
    assert curve.cumulative_uplift.tolist() == pytest.approx(
        (ranked.weighted_uplift - cost).cumsum()
    )
    (summary,) = run.read_report("scoring_effect_summary")
    assert summary["median_cate"] == pytest.approx(ranked.cate.median())


@pytest.mark.parametrize("count", [120, 1_000_000])
def test_top_n_list_matches_ranking_prefix(spark, planted, count):
    member_values = compute_member_values(
        spark, planted, DEFAULT_RULES, None, TargetingPolicy()
    )
    query = f"SELECT member_id, rank FROM ({targeting_sql.RANKED_MEMBERS}) WHERE rank <= {count}"
    top_members = targeting.build_compact_list(member_values, count).select(
        "member_id", "rank"
    )
    assert_matches_sql(top_members, planted, query)


def test_missing_column_or_input_raises_input_error(spark, data, folder):
    model_path = str(data / "model_leaves.parquet")
    write_parquet(data / "scoring_claims.parquet", SCORING_INPUTS.app_usage.columns, [])
    with pytest.raises(InputError, match="diagnosis_date.*icd_code"):
        run_targeting(spark, str(data), model_path, folder)
    with pytest.raises(InputError, match="Missing input"):
        run_targeting(spark, str(data / "elsewhere"), model_path, folder)


@pytest.fixture
def job(spark, data, folder) -> ResumableTargeting:
    return ResumableTargeting(
        spark, str(data), str(data / "model_leaves.parquet"), folder
    )


def run_job(job: ResumableTargeting, stop_in: str | None = None) -> list[str]:
    """Run the job and return the executed stages. Interrupt ``stop_in``, if set, before commit."""
    executed_stages = []

    def spy_on_stage(name: str):
        original = getattr(ResumableTargeting, name)

        def wrapper(*args) -> None:
            executed_stages.append(name)
            original(*args)
            if name == stop_in:
                raise KeyboardInterrupt

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in STAGES:
            patch.setattr(ResumableTargeting, name, spy_on_stage(name))
        job.run()
    return executed_stages


@pytest.mark.parametrize("stop_in", STAGES)
def test_restart_resumes_from_interrupted_stage(spark, job, stop_in):
    with pytest.raises(KeyboardInterrupt):
        run_job(job, stop_in)
    assert current_run(spark, job.output_folder) is None

    assert run_job(job) == STAGES[STAGES.index(stop_in) :]
    published_run = current_run(spark, job.output_folder)
    assert run_job(job) == []
    assert current_run(spark, job.output_folder) == published_run
    assert_matches_sql(job.run(), job.input_folder, targeting_sql.OUTREACH_TARGETING)


def test_stage_reruns_when_dependencies_change(job, data):
    run_job(job)
    assert (
        run_job(replace(job, policy=TargetingPolicy(cost_per_member=0.1))) == STAGES[2:]
    )
    write_leaves(data / "model_leaves.parquet", {1: TREES[1]})
    assert run_job(job) == STAGES[1:]
    write_parquet(data / "scoring_claims.parquet", SCORING_INPUTS.claims.columns, [])
    assert run_job(job) == STAGES
    assert (
        run_job(replace(job, rules=FeatureRules(observation_end=date(2025, 8, 1))))
        == STAGES
    )
