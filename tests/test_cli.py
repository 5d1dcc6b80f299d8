"""Test the CLI as documented in the README."""

import re
import shlex
import time
from pathlib import Path
from threading import Thread

import pyarrow.parquet as pq
import pytest

from msgflow import cli
from msgflow.sources.topics import FolderTopic
from tests.samples import read_message_ids, read_payloads


@pytest.fixture
def msgflow(spark, tmp_path, stored_dir):
    """Run a CLI command, expanding ``~x`` to a temp path and ``@x`` to a stored table's path."""

    def run(command):
        expanded_command = re.sub(r"@(\w+)", rf"{stored_dir}/\1.parquet", command)
        cli.main(shlex.split(expanded_command.replace("~", f"{tmp_path}/")))

    return run


@pytest.fixture
def saved(msgflow, tmp_path_factory):
    """Run a CLI command with ``--save`` and return the saved rows."""

    def run(command):
        output_dir = tmp_path_factory.mktemp("saved") / "result"
        msgflow(f"{command} --save {output_dir}")
        return pq.read_table(output_dir).to_pylist()

    return run


@pytest.fixture
def topic(spark, tmp_path):
    return lambda name: FolderTopic(spark, str(tmp_path / name))


def test_readme_commands_are_valid():
    readme = (
        (Path(__file__).parent.parent / "README.md").read_text().replace("\\\n", "")
    )
    commands = re.findall(r"^python -m msgflow (\w.*)$", readme, re.MULTILINE)
    assert commands
    for command in commands:
        cli.build_parser().parse_args(shlex.split(command, comments=True))


def test_end_to_end_flow_with_default_message_count(msgflow, topic):
    msgflow("generate --output ~raw --pause 0")
    msgflow(
        "flow --source ~raw --enriched ~enriched --appended ~appended --snapshots ~totals"
        " --checkpoint ~checkpoint --drain"
    )
    assert read_payloads(topic("totals"))[-1] == {
        "even_counter": 500,
        "odd_counter": 500,
    }
    assert read_message_ids(topic("appended")) == list(range(1, 1001))


def test_streaming_jobs_run_standalone(msgflow, saved, topic):
    msgflow("generate --output ~raw --count 3 --pause 0")
    jobs = [
        "enrich --source ~raw --output ~enriched ~mirror",
        "append --source ~enriched --output ~appended",
        "count --source ~mirror --output ~totals --unique",
        "copy --source ~raw --output ~copy --start earliest",
        "fan-out --source ~enriched --table ~files --output ~fanned",
        "route --source ~enriched --even ~even --odd ~odd --unflagged ~rest",
        "validate --source ~raw --table ~typed --quarantine ~rejected",
        "enrich --source ~raw --output ~followed --commits ~commits --take-over @offset_commits",
        "fan-in --source ~enriched --mirror ~mirror --output ~merged --table ~seen",
        "land --source ~raw --table ~landed --quarantine ~no-objects",
        "watch --source ~raw --enriched ~enriched --table ~answers",
    ]
    for index, job in enumerate(jobs):
        msgflow(f"{job} --checkpoint ~checkpoint{index} --drain")
    for name in ("appended", "copy", "fanned", "followed", "merged"):
        assert read_message_ids(topic(name)) == [1, 2, 3]
    assert (read_message_ids(topic("even")), read_message_ids(topic("odd"))) == (
        [2],
        [1, 3],
    )
    assert read_payloads(topic("totals")) == [{"even_counter": 1, "odd_counter": 2}]
    rejected = saved("show quarantine --table ~rejected")
    assert [row["status"] for row in rejected] == ["incomplete"] * 3
    assert [row["deliveries"] for row in saved("show watch --table ~answers")] == [
        1
    ] * 3
    assert len(saved("show land --table ~landed")) == 3
    lag = saved("report lag --source ~raw --commits ~commits")
    assert {row["records_behind"] for row in lag} == {0}


def test_job_removes_stop_file_from_its_control_dir(msgflow, tmp_path):
    control_dir = tmp_path / "checkpoint/job/control"

    def request_stop():
        while not (run_dirs := [*control_dir.glob("run-*")]):
            time.sleep(0.1)
        (run_dirs[0] / "stop").touch()

    Thread(target=request_stop, daemon=True).start()
    msgflow("copy --source @inbound_records --output ~copy --checkpoint ~checkpoint")
    assert not [*control_dir.iterdir()]


@pytest.mark.parametrize(
    "job",
    [
        "minute-counts",
        "closed-hours",
        "alerts",
        "latest",
        "progress",
        "bursts",
        "hot-keys",
    ],
)
def test_show_reads_streaming_output_table(msgflow, saved, job):
    msgflow(
        f"{job} --source @inbound_records --table ~table --checkpoint ~checkpoint --drain"
    )
    assert saved(f"show {job} --table ~table")


def test_maintenance_jobs_are_idempotent(msgflow, saved, topic):
    source_arg = "--source @inbound_records"
    commits_arg = "--commits @offset_commits"
    jobs = [
        f"resume {source_arg} {commits_arg} --output ~resumed --state ~state",
        f"rekey {source_arg} --output ~rekeyed --quarantine ~no-id",
        f"trim {source_arg} {commits_arg} --output ~trimmed",
        f"merge {source_arg} --table ~store --quarantine ~set-aside",
        f"backfill {source_arg} --table ~history",
        f"dedupe {source_arg} --table ~deduped",
        f"redrive {source_arg} --output ~retry --quarantine ~held",
        f"redeliver {source_arg} --sink @enriched_records ~redelivered",
    ]
    topics = ("resumed", "rekeyed", "no-id", "trimmed", "retry", "redelivered")
    tables = ("store", "history", "deduped")

    def run_jobs_and_collect_counts():
        for job in jobs:
            msgflow(job)
        daily_counts = saved(f"daily-counts {source_arg} --table ~days")
        return (
            [topic(name).read().count() for name in topics],
            [len(saved(f"show snapshot --table ~{name}")) for name in tables],
            sorted(tuple(row.values()) for row in daily_counts),
        )

    first_run_counts = run_jobs_and_collect_counts()
    assert all(map(all, first_run_counts))
    assert run_jobs_and_collect_counts() == first_run_counts


def test_export_archive_replay_and_catch_up_preserve_records(msgflow, saved, topic):
    msgflow("generate --output ~raw --count 5 --pause 0")
    msgflow("export --source ~raw --lines ~lines")
    msgflow("archive --source ~raw --archive ~archive --checkpoint ~checkpoint --drain")
    msgflow("compact --archive ~archive")
    msgflow("replay --source ~raw --output ~again --since 2020-01-01")
    msgflow("catch-up --source ~raw --table ~batches --checkpoint ~pages --limit 3")
    expected = [f'{{"message_id": {n}}}' for n in range(1, 6)]
    commands = (
        "load --lines ~lines",
        "read --source ~again",
        "show catch-up --table ~batches",
    )
    for command in commands:
        assert sorted(row["value"] for row in saved(command)) == expected
    assert len(saved("show archive --table ~archive")) == 5


@pytest.mark.parametrize(
    ("report", "column"),
    [
        ("quality --source @inbound_records", "share"),
        ("fields --source @enriched_records --names note", "note"),
        ("reconcile --source @upstream_records --enriched @enriched_records", "status"),
        (
            "start-positions --source @inbound_records --commits @offset_commits"
            " --groups @consumer_groups",
            "start_offset",
        ),
    ],
)
def test_reports_accept_custom_input_paths(saved, report, column):
    assert column in saved(f"report {report}")[0]


@pytest.mark.parametrize(
    ("job", "kept"),
    [
        ("forecast", "/model"),
        ("profiles", "/centres"),
        ("distinct-ids", ""),
        ("undelivered --enriched @enriched_records", ""),
        ("sample --percent 50", ""),
    ],
)
def test_models_and_summaries_are_persisted(saved, job, kept):
    assert saved(f"{job} --source @upstream_records --store ~store")
    assert saved(f"show snapshot --table ~store{kept}")


def test_catalog_queries_can_be_listed_and_run(msgflow, saved, stored_dir, capsys):
    msgflow("queries")
    assert "consumer_lag " in capsys.readouterr().out
    assert saved(f"query parity_totals --data {stored_dir}")[0]["even_counter"] > 0
