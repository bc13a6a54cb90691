"""Tests for query plan and job properties that matter at scale but do not show in small results."""

import re
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import udf

from tests.comparison import assert_same_rows, data_dir, get_query_plan
from upliftspark.config import DEFAULT_POLICY, DEFAULT_RULES
from upliftspark.errors import InputError
from upliftspark.operators import targeting
from upliftspark.operators.ordering import with_rank
from upliftspark.plans.targeting import write_outreach_list
from upliftspark.queries.catalog import QUERIES
from upliftspark.queries.common import compute_member_values
from upliftspark.runtime import collect_bounded, get_shared_folder
from upliftspark.sources.runs import Run
from upliftspark.sources.store import Store, Table, apply_stream_batch


@pytest.fixture
def plans(spark, configure, as_on_a_cluster, monkeypatch):
    """Return a function that captures the plans of a query's checkpoints, followed by its final plan."""
    configure("spark.sql.maxMetadataStringLength", "1000")
    dataframe_class = type(spark.range(1))
    original_checkpoint = dataframe_class.checkpoint

    def capture_plans(name: str, mode: str = "simple") -> str:
        checkpoint_plans = []

        def checkpoint_spy(df):
            checkpoint_plans.append(get_query_plan(df, mode))
            return original_checkpoint(df)

        monkeypatch.setattr(dataframe_class, "checkpoint", checkpoint_spy)
        result_df = QUERIES[name](spark, data_dir("sf0.001"))
        return "\n".join([*checkpoint_plans, get_query_plan(result_df, mode)])

    return capture_plans


@pytest.mark.parametrize(
    "name",
    [
        "ranked_members",
        "net_value_curve",
        "roc_curve",
        "feature_summary",
        "csv_rejected_values",
    ],
)
def test_plan_avoids_python_udfs_nested_loop_joins_and_single_partition_sorts(
    plans, name
):
    plan = plans(name)
    assert not re.search(
        "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoopJoin", plan
    )
    assert not re.search(r"Sort \[.*\n.*Exchange SinglePartition", plan)


@pytest.fixture
def member_shuffles(spark, as_on_a_cluster, monkeypatch) -> list[str]:
    """Record each subsequent shuffle of member IDs, excluding plans that sample for partition bounds."""
    dataframe_class = type(spark.range(1))
    exchanges = []

    def record_shuffles(action):
        def wrapper(df, *args):
            plan = get_query_plan(df, "formatted")
            if ") Sample" not in plan:
                exchanges.extend(
                    re.findall(r"\) Exchange\nInput .*\bmember_id#.*", plan)
                )
            return action(df, *args)

        return wrapper

    monkeypatch.setattr(
        dataframe_class, "write", property(record_shuffles(dataframe_class.write.fget))
    )
    for name in ("checkpoint", "collect"):
        monkeypatch.setattr(
            dataframe_class, name, record_shuffles(getattr(dataframe_class, name))
        )
    return exchanges


@pytest.fixture(scope="module")
def valued(spark, planted):
    return compute_member_values(spark, planted, DEFAULT_RULES, None, DEFAULT_POLICY)


def test_running_sums_shuffle_members_once(valued, member_shuffles):
    targeting.accumulate_uplift(valued).collect()
    assert len(member_shuffles) == 1


def test_outreach_list_curve_and_reports_share_one_shuffle(
    spark, valued, member_shuffles, folder
):
    write_outreach_list(valued, 0.0, Run(spark, folder))
    assert len(member_shuffles) == 1


def test_compact_outreach_list_avoids_single_task_merge(plans):
    assert "TakeOrdered" not in plans("compact_outreach_list")


def test_knee_detection_avoids_global_sort_and_window(plans):
    assert not re.search("rangepartitioning|Window", plans("outreach_size_by_cost"))


def test_page_text_is_scanned_and_lowercased_once(plans):
    plan = plans("ranked_members")
    assert len(re.findall(r"ReadSchema: .*description", plan)) == 1
    assert plan.count("lower(description") == 1


def test_feature_joins_reuse_aggregation_partitioning(plans):
    assert plans("treatment_effects").count("Exchange hashpartitioning") == 1 + 3 * 2


def test_priority_scores_prune_page_text_and_push_down_claims_filter(plans):
    plan = plans("priority_scores")
    assert "description" not in plan
    assert "In(icd_code, [E11.9,I10,Z71.3])" in plan


def test_log_anchors_do_not_shuffle_log_rows(plans):
    assert "hashpartitioning" not in plans("log_anchors")


def test_csv_text_is_split_once(plans):
    assert plans("csv_rejected_values").count("regexp_extract_all(csv_text") == 1


@pytest.mark.parametrize("name", ["treatment_effects", "csv_rejected_values"])
def test_codegen_methods_stay_below_jit_size_limit(plans, configure, name):
    configure("spark.sql.adaptive.enabled", "false")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plans(name, "codegen"))
    assert max(map(int, method_sizes)) < 8000


def test_ranks_and_stored_rows_are_correct_after_task_retries(
    spark, as_on_a_cluster, folder
):
    @udf("long")
    def fail_on_first_attempt(member_id):
        if member_id % 100 == 50 and TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return member_id

    members_df = spark.range(0, 300, 1, 3).select(
        fail_on_first_attempt("id").alias("member_id")
    )
    ranked_df = with_rank(members_df, ["member_id DESC"]).select("member_id", "rank")
    assert_same_rows(
        ranked_df, [(member_id, 300 - member_id) for member_id in range(300)]
    )

    apply_stream_batch(
        members_df, folder, lambda store, df: store.append(Table("members"), df), "only"
    )
    assert_same_rows(Store(spark, folder).read(Table("members")), zip(range(300)))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), "The numbers", limit=3)) == 3
    with pytest.raises(InputError, match="more than 3 rows"):
        collect_bounded(spark.range(4), "The numbers", limit=3)


def make_stub_session(master: str, conf: dict) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_shared_checkpoint_dir():
    configured_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session("yarn", {}))
