"""Test the CLI, session defaults and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from availcast import cli
from availcast.session import (
    CHECKPOINT_SETTING,
    resolve_output_dir,
    session_defaults,
    ensure_checkpoint_dir,
)
from tests.support import deal, make_weekly_log_rows, write_inputs


@pytest.fixture
def run(spark, tmp_path, capsys):
    input_dir = write_inputs(
        tmp_path,
        inventory_log=make_weekly_log_rows([1000] * 8),
        rfp_commitments=[deal()],
    )

    def run_command(name, *options):
        cli.main(
            [name, "--input", input_dir, "--output", str(tmp_path / "out"), *options]
        )
        return capsys.readouterr().out

    return run_command


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.discover_commands()) <= set(capsys.readouterr().out.split())


def test_query_result_is_printed_and_saved(run, tmp_path):
    assert "Valid Traffic" in run("ivt_share", "--format", "csv")
    (csv_path,) = (tmp_path / "out/queries/ivt_share").glob("v000001/*.csv")
    assert csv_path.read_text().splitlines()[1:] == [
        "Valid Traffic,8,100.0",
        "IVT Flagged,0,0.0",
    ]


def test_forecast_options_are_passed_to_job(run):
    options = (
        "--buffer 0.5 --uplift 3 --horizon-weeks 2 --smoothing 0.5 0.25 0.25".split()
    )
    rows = [line.split("|") for line in run("presales_forecast", *options).splitlines()]
    assert [int(row[4]) for row in rows if "2024" in "".join(row)] == [1500, 500]


def test_runs_custom_sql_script(run, tmp_path):
    script = tmp_path / "own.sql"
    script.write_text(
        "-- name: priced\nSELECT '₹' || cpm_inr AS cpm FROM inventory_log", "utf-8"
    )
    assert "|priced|8|" in run("sql_report_pack", "--script", str(script)).replace(
        " ", ""
    )


def test_custom_proposals_and_campaign_dates_are_passed_to_queries(run, tmp_path):
    proposals = tmp_path / "proposals.csv"
    header = (
        "rfp_id,target_segment,target_device,start_date,end_date,committed_impressions"
    )
    proposals.write_text(f"{header}\nNew,readers,mobile,2024-12-09,2024-12-22,5101\n")
    check_output = run("proposed_deal_check", "--proposals", str(proposals))
    assert "|New|overbooks|2024-12-09|5100|" in check_output.replace(" ", "")
    plan_output = run("rolling_campaign_plan", "--campaign", "2025-03-01", "2025-03-10")
    assert "|2025-03-03|1700.0|0.0|0|0|" in plan_output.replace(" ", "")


def test_rejects_out_of_range_buffer(run):
    with pytest.raises(SystemExit):
        run("presales_forecast", "--buffer", "15")


def test_output_defaults_to_unique_checkpoint_subdirectory(spark):
    first, second = (Path(resolve_output_dir(spark, None)) for _ in range(2))
    assert first != second and str(first.parent) == spark.conf.get(CHECKPOINT_SETTING)


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_session_defaults_preserve_user_config_and_reset_on_exit(spark):
    user_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with session_defaults(spark, {user_key: "1", unset_key: "5"}):
        assert (spark.conf.get(user_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key) == "0"
