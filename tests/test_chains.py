"""Tests for the two end-to-end pipelines, stage resumption, the CLI and cluster configuration."""

import json
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from riskloom import cli, runtime
from riskloom.errors import MissingInputError, RiskloomError
from riskloom.forest.growth import Settings
from riskloom.plans import (
    explanations,
    investor_chain,
    investor_labels,
    prices_sql,
    scoring,
    stock_chain,
    stock_risk_sql,
)
from riskloom.plans.stages import run_stages
from riskloom.sources.tables import read_table
from riskloom.vocabulary import ANSWERS, STOCK_LEVELS
from tests.samples import FIRST_DAY, make_download, make_price_file, record
from tests.support import assert_same_rows, run_sql, write_tables


def get_parquet_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


def test_stages_resume_and_rerun_invalidates_downstream_stages(spark, tmp_path):
    completed = []

    def run(only=None, resume=False, failing=None):
        def run_stage(name):
            if name == failing:
                raise OSError("the cluster went away")
            completed.append(name)

        completed.clear()
        run_stages(
            spark,
            str(tmp_path),
            {name: lambda name=name: run_stage(name) for name in "abc"},
            only,
            resume,
        )
        return "".join(completed)

    with pytest.raises(MissingInputError, match="'a'"):
        run(only="b")
    with pytest.raises(ValueError, match="no stage"):
        run(only="z")
    with pytest.raises(OSError):
        run(failing="b")
    assert [
        run(resume=True),
        run(resume=True),
        run(only="b"),
        run(resume=True),
        run(),
    ] == ["bc", "", "b", "c", "abc"]
    with pytest.raises(OSError):
        run(only="a", failing="a")
    assert run(resume=True) == "abc"


def test_stock_pipeline_resumes_and_produces_expected_recommendations(
    spark, medium_dir, tmp_path
):
    output_dir = str(tmp_path)
    pipeline_dir = tmp_path / "stock_chain"
    for stage in ("raw", "cleaned"):
        assert (
            stock_chain.stock_end_to_end(
                spark, medium_dir, output_dir, stage=stage
            ).collect()
            == []
        )
    cleaned_mtimes = get_parquet_mtimes(pipeline_dir / "cleaned")
    result = stock_chain.stock_end_to_end(
        spark, medium_dir, output_dir, resume=True
    ).toArrow()
    assert (
        cleaned_mtimes
        and get_parquet_mtimes(pipeline_dir / "cleaned") == cleaned_mtimes
    )

    landed_sql = f"({prices_sql.PRICE_FILES_CLEAN}) SEMI JOIN ({prices_sql.PRICE_DOWNLOAD_LANDING}) USING (download_id)"
    landed_bars = run_sql(medium_dir, f"SELECT *, 0 AS bar_id FROM {landed_sql}")
    metrics = run_sql(medium_dir, stock_risk_sql.STOCK_METRICS, price_bars=landed_bars)
    assert_same_rows(result.select(range(6)), metrics.select(result.column_names[:6]))

    stocks = result.to_pandas()
    assert (
        tuple(
            stocks.groupby("risk_level")
            .annual_volatility_pct.mean()
            .sort_values()
            .index
        )
        == STOCK_LEVELS
    )
    top_stocks = stocks[stocks.risk_level == "Medium Risk"].nlargest(5, "score")
    assert list(top_stocks.stock_rank) == list(range(1, stocks.stock_rank.count() + 1))
    assert list(top_stocks.shares) == list(
        100_000 / len(top_stocks) // top_stocks.latest_close
    )


def test_failed_quality_check_skips_downstream_layers(spark, tmp_path):
    body = make_price_file(
        *(f"{FIRST_DAY + timedelta(day)},1,1,1,1,{day + 1},1" for day in range(49))
    )
    data_dir = write_tables(
        tmp_path / "in", price_downloads=[make_download(".IDX", body)]
    )
    assert stock_chain.stock_end_to_end(spark, data_dir, str(tmp_path)).collect() == []
    pipeline_dir = tmp_path / "stock_chain"
    assert pq.read_table(pipeline_dir / "cleaned").num_rows == 49
    assert not any(
        (pipeline_dir / layer).exists() for layer in ("training", "labelled", "report")
    )
    with pytest.raises(MissingInputError, match="training"):
        stock_chain.stock_end_to_end(spark, data_dir, str(tmp_path), stage="report")


def test_investor_pipeline_resumes_without_refitting_and_saved_model_scores_requests(
    spark, small_dir, medium_dir, tmp_path, monkeypatch
):
    def raise_cluster_error(*_):
        raise OSError("the cluster went away")

    output_dir = str(tmp_path)
    pipeline_dir = tmp_path / "investor_chain"
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(investor_chain, "write_evaluation", raise_cluster_error)
        investor_chain.investor_end_to_end(spark, medium_dir, output_dir)
    model_mtimes = get_parquet_mtimes(pipeline_dir / "model")
    result = investor_chain.investor_end_to_end(
        spark, medium_dir, output_dir, resume=True
    )
    assert model_mtimes and get_parquet_mtimes(pipeline_dir / "model") == model_mtimes

    label_cols = result.columns[:3]
    assert_same_rows(
        result.select(label_cols),
        investor_labels.investor_risk_labels(spark, medium_dir).select(label_cols),
    )
    test_rows = result.where("data_split = 'test'").toPandas()
    accuracy = (test_rows.predicted_level == test_rows.investor_risk_level).mean()
    assert accuracy > 0.65 and len(test_rows) == pytest.approx(
        result.count() / 5, abs=1.5
    )
    assert json.loads((pipeline_dir / "evaluation" / "metrics.json").read_text())[
        "accuracy"
    ] == pytest.approx(accuracy)

    steps = explanations.shapley_waterfall(
        spark, small_dir, model_dir=str(pipeline_dir / "model")
    )
    scored = scoring.investor_risk_predict(
        spark, small_dir, model_dir=str(pipeline_dir / "model")
    ).drop("investor_id")
    final_steps = steps.where("step_no = 24").selectExpr(
        "request_id", "risk_level", "round(running_value, 4) AS confidence"
    )
    assert_same_rows(final_steps, scored)


def test_cli_lists_all_jobs_and_parses_job_parameters():
    parser = cli.build_parser()
    assert all(name in parser.format_help() for name in cli.get_all_jobs())
    options = parser.parse_args(
        ["investor_end_to_end", "--data", "x", "--resume", "--grid", "10,5", "20,0,2,8"]
    )
    assert (options.resume, options.stage, options.grid) == (
        True,
        None,
        [Settings(10, 5), Settings(20, 0, 2, 8)],
    )


def test_readme_lists_all_jobs():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in cli.get_all_jobs() if f"| `{name}` |" not in readme] == []


def test_cli_runs_job_and_reports_missing_input(
    spark, small_dir, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda name, settings: spark)
    command = [
        "stock_recommendations",
        "--output",
        str(tmp_path),
        "--length",
        "1",
        "--data",
    ]
    assert cli.main([*command, small_dir]) == 0
    assert pq.read_table(tmp_path / "results" / "stock_recommendations")[
        "allocated"
    ].to_pylist() == [100_000]
    assert cli.main([*command, str(tmp_path)]) == 1
    assert "price_bars is missing" in capsys.readouterr().err


def test_cli_imports_csv_files_as_input_tables(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name, settings: spark)
    raw_dir = tmp_path / "raw"
    answers_path = tmp_path / "answers.csv"
    data_dir = str(tmp_path / "tables")
    raw_dir.mkdir()
    (raw_dir / "M&M 1_NS.csv").write_text(make_price_file("2025-01-02,1,2,3,4,5,6"))
    (raw_dir / "notes.txt").write_text("not a price file")
    header = ",".join(f"{name.replace('_', ' ').title()}?" for name in ANSWERS)
    answers_path.write_text(
        "\n".join([header, record(source='"a ""b"",\nc"'), record(age="N/A")])
    )

    source_args = [
        "--prices",
        str(raw_dir),
        "--answers",
        str(answers_path),
        "--multi-line",
    ]
    assert cli.main(["import", "--data", data_dir, *source_args]) == 0
    assert cli.main(["import", "--data", data_dir, *source_args]) == 1
    responses = read_table(spark, data_dir, "survey_responses").orderBy("response_id")
    assert responses.select("age", "source").collect() == [
        ("31", 'a "b",\nc'),
        (None, "Internet"),
    ]
    assert (
        cli.main(["aligned_price_matrix", "--data", data_dir, "--csv", str(tmp_path)])
        == 0
    )
    (exported,) = (tmp_path / "aligned_price_matrix").glob("*.csv")
    assert (
        exported.read_text() == "trade_date,n_priced,adj_closes\n2025-01-02,1,[5.0]\n"
    )
    assert read_table(spark, data_dir, "price_bars").first().stock == "M&M 1_NS"


def test_output_defaults_to_checkpoint_dir_which_is_required_on_cluster():
    checkpoint_dirs = []
    spark_context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///scratch"}, sparkContext=spark_context
    )
    assert runtime.resolve_output_dir(session, None).startswith(
        "hdfs:///scratch/"
    ) and checkpoint_dirs == ["hdfs:///scratch"]
    with pytest.raises(RiskloomError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
