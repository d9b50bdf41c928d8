"""Test the CLI, the shared checkpoint directory and runtime safeguards."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from presslens import cli
from presslens.jobs.scoring import load_model
from presslens.operators import distribution
from presslens.plans.catalog import PLANS
from presslens.sources.storage import Workspace, get_checkpoint_dir


def test_every_job_has_help_and_every_plan_is_listed(capsys):
    for job in cli.JOBS:
        with pytest.raises(SystemExit, match="0"):
            cli.main([job.__name__.replace("_", "-"), "--help"])
        assert "--output" in capsys.readouterr().out
    cli.main(["list-plans"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        PLANS
    )


def test_cli_runs_plan_by_name(spark, small_data, tmp_path):
    path_args = ["--data-dir", small_data, "--output", str(tmp_path)]
    cli.main(["--show", "0", "run-plan", "--name", "type_counts", *path_args])
    assert sum(
        pq.read_table(tmp_path / "type_counts")["share"].to_pylist()
    ) == pytest.approx(1)
    with pytest.raises(SystemExit, match="2"):
        cli.main(["run-plan", "--name", "nothing", *path_args])


def test_fresh_workspaces_are_unique_and_under_checkpoint_dir(spark):
    first = Workspace.fresh(spark, "job")
    second = Workspace.fresh(spark, "job")
    assert first.root != second.root
    assert first.root.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_workspace_overwrites_only_its_own_tables(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    spark.range(3).write.parquet(workspace.path("theirs"))
    with pytest.raises(FileExistsError):
        workspace.write("theirs", spark.range(1))
    assert workspace.read("theirs").count() == 3
    assert [workspace.write("ours", spark.range(n)).count() for n in (3, 1)] == [3, 1]


def test_load_model_rejects_unknown_name_and_logs_missing_model(
    spark, small_data, caplog
):
    weights_path = f"{small_data}/saved_weights.parquet"
    with pytest.raises(ValueError, match="choose one of"):
        load_model(spark, weights_path, "nothing")
    load_model(spark, weights_path, "metadata_logistic")
    assert "has no model 'metadata_logistic'" in caplog.text


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_oversized_tables_are_not_collected_or_broadcast(spark, monkeypatch):
    monkeypatch.setattr(distribution, "MAX_SMALL_BYTES", 1_000)
    assert distribution.collect_if_small(spark.range(10)).num_rows == 10
    oversized_df = spark.range(1).selectExpr("repeat('x', 2000) AS text")
    monkeypatch.setattr(type(oversized_df), "toArrow", None)
    assert distribution.collect_if_small(oversized_df) is None
    assert not distribution.is_small(
        oversized_df.selectExpr("array(named_struct('nested', map(1, text))) AS deep")
    )
    for df, expect_broadcast in ((spark.range(10), True), (oversized_df, False)):
        plan = (
            distribution.broadcast_if_small(df)
            ._jdf.queryExecution()
            .analyzed()
            .toString()
        )
        assert ("broadcast" in plan) == expect_broadcast
    with pytest.raises(ValueError, match="the list exceeds"):
        distribution.collect_small(oversized_df, "the list")
