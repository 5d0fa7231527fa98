from pathlib import Path

import pytest

from enrollsync import cli
from enrollsync.jobs import JOBS
from tests.support import to_multiset, make_course, rows


@pytest.fixture
def main(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return cli.main


def test_every_job_has_subcommand_with_help(capsys):
    parser = cli.build_parser()
    for name in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "input_dir" in capsys.readouterr().out


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in JOBS if f"`{name}`" not in jobs_doc] == []


def test_options_are_passed_to_job(spark, main, landing, tmp_path):
    landing.add(course_list=[make_course(0, 1, custom_field_5="2024-07-01 12:00")])
    output_path = str(tmp_path / "result")
    main(
        [
            "stage_courses",
            landing.path,
            "--run-start",
            "2024-11-08T06:00",
            "--zone",
            "Europe/Berlin",
            "--save",
            output_path,
        ]
    )
    assert rows(
        spark.read.parquet(output_path), "trigger_datetime", "session_time"
    ) == to_multiset((1731045600000, "12:00:00 CEST"))


def test_prints_result_without_save_option(main, landing, capsys):
    main(
        [
            "split_course_codes",
            landing.add(course_list=[make_course(0, 1, "24NEGO-117-C3")]).path,
        ]
    )
    assert "NEGO-117" in capsys.readouterr().out


def test_sync_run_requires_state_and_outbox_dirs(capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.build_parser().parse_args(["sync_run", "landing"])
    assert "--state-dir, --outbox-dir" in capsys.readouterr().err


def test_boolean_flag_defaults_to_false():
    argv = ["sync_run", "landing", "--state-dir", "state", "--outbox-dir", "outbox"]
    assert cli.build_parser().parse_args(argv).carry_creates is False
    assert (
        cli.build_parser().parse_args([*argv, "--carry-creates"]).carry_creates is True
    )


def test_crm_object_names_are_configurable():
    args = cli.build_parser().parse_args(
        ["batch_outbox", "landing", "--crm", "courses=2-17,instances=2-18"]
    )
    assert (args.crm.contacts, args.crm.courses, args.crm.instances) == (
        "contacts",
        "2-17",
        "2-18",
    )


def test_queue_requests_reads_from_outbox_dir(main, landing, tmp_path, capsys):
    landing.add(course_list=[make_course(0, 5)])
    main(
        [
            "sync_courses",
            landing.path,
            "--outbox-dir",
            str(tmp_path),
            "--run-start",
            "5000",
        ]
    )
    capsys.readouterr()
    main(
        [
            "queue_requests",
            str(tmp_path),
            "--run-name",
            "5000",
            "--sections",
            "courses",
            "--crm",
            "courses=2-17",
        ]
    )
    assert '"lms_course_id":5' in capsys.readouterr().out
