"""End-to-end CLI tests: ingest a landing folder, run queries and reports, replay and expire."""

import json

import pytest

from tests.samples import make_raw_file_row, write_landing_file
from wattmill.cli import EXIT_REJECTED_FILES, REPORTS, main
from wattmill.declarations import feed_to_json
from wattmill.schema import LOAD_LOG, SOURCE_SNAPSHOT
from wattmill.sources.tables import Tables
from wattmill.trials.loads import INTERTIE_PLAN


def read_exported_rows(folder):
    return [
        json.loads(line)
        for path in sorted(folder.glob("*.json"))
        for line in path.read_bytes().splitlines()
    ]


@pytest.mark.usefixtures("spark")
def test_end_to_end_from_landing_folder_to_export(tmp_path, capsys):
    def run_cli(command):
        return main(command.format(tmp_path).split())

    write_landing_file(
        tmp_path / "landing",
        make_raw_file_row(1, "spot", raw_relpath="jepx_spot/2024-03-31/spot_2023.csv"),
    )
    # Simulate an error page served instead of the file.
    write_landing_file(
        tmp_path / "landing",
        make_raw_file_row(2, "trunk", b"<html>Down for maintenance</html>"),
    )
    ingest_command = "ingest --landing {0}/landing --warehouse {0}/warehouse --mode daily --date 2024-03-31"

    assert run_cli(f"{ingest_command} --dry-run --sources spot") == 0
    assert not (tmp_path / "warehouse").exists()
    assert run_cli(ingest_command) == EXIT_REJECTED_FILES
    assert [line.split() for line in capsys.readouterr().out.splitlines()] == [
        ["spot", "checked", "1"],
        ["spot", "loaded", "1"],
        ["trunk", "quarantined", "drift", "1"],
    ]

    assert (
        run_cli(
            "query spot --tables {0}/warehouse --area 東京 --limit 2 --output {0}/prices"
        )
        == 0
    )
    assert [
        row["market_ts_jst"] for row in read_exported_rows(tmp_path / "prices")
    ] == ["2024-03-31T23:30:00", "2024-03-31T23:00:00"]

    write_landing_file(tmp_path / "landing", make_raw_file_row(3, "reserve"))
    assert (
        run_cli("watch --landing {0}/landing --warehouse {0}/warehouse")
        == EXIT_REJECTED_FILES
    )
    assert run_cli("watch --landing {0}/landing --warehouse {0}/warehouse") == 0
    assert (
        run_cli(
            "replay --warehouse {0}/warehouse --into {0}/rebuilt --as-of 2999-01-01T00:00+09:00"
        )
        == EXIT_REJECTED_FILES
    )
    assert run_cli("report snapshot_usage --tables {0}/rebuilt --output {0}/usage") == 0
    assert sorted(
        (row["source_name"], row["n_facts"])
        for row in read_exported_rows(tmp_path / "usage")
    ) == [("reserve", 3), ("spot", 27)]

    capsys.readouterr()
    assert (
        run_cli("expire --warehouse {0}/rebuilt --as-of 2040-01-01 --min-age-days 0")
        == 0
    )
    assert "/rebuilt/fact_spot/" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    "command",
    [
        "ingest --landing {0} --warehouse {0}/warehouse --mode backfill --from 2024-03-02 --to 2024-03-01",
        "ingest --landing {0} --warehouse {0}/warehouse --mode now --sources weather",
        "ingest --landing {0} --mode now",
        "query intraday --tables {0} --limit 0",
        "report generation_mix --tables {0} --set colour=red",
    ],
)
def test_rejects_invalid_arguments_before_writing(tmp_path, command):
    with pytest.raises(SystemExit, match="2"):
        main(command.format(tmp_path).split())
    assert not any(tmp_path.iterdir())


@pytest.mark.usefixtures("spark")
def test_report_accepts_typed_parameters(empty, tmp_path):
    settings = (
        "--set first_date=2025-03-31 --set last_date=2025-04-01 --set sources=spot"
    )
    assert (
        main(
            f"report missing_deliveries --tables {empty} {settings} --output {tmp_path}/days".split()
        )
        == 0
    )
    assert sorted(
        row["fiscal_year"] for row in read_exported_rows(tmp_path / "days")
    ) == [2024, 2025]


@pytest.mark.usefixtures("spark")
def test_unsupported_filter_is_ignored_with_warning(typical, tmp_path, caplog):
    assert (
        main(
            f"query intraday --tables {typical} --area 東京 --limit 3 --output {tmp_path}/rows".split()
        )
        == 0
    )
    assert len(read_exported_rows(tmp_path / "rows")) == 3
    assert "--area is ignored" in caplog.text


@pytest.mark.usefixtures("spark")
def test_query_prints_all_rows_up_to_limit(typical, capsys):
    assert main(f"query spot --tables {typical} --limit 2000".split()) == 0
    assert capsys.readouterr().out.count("\n|2024-") == 2000


def test_registered_feed_is_available_to_later_commands(spark, tmp_path, capsys):
    def run_cli(command):
        return main(f"{command} --warehouse {{0}}/warehouse".format(tmp_path).split())

    write_landing_file(
        tmp_path / "landing",
        make_raw_file_row(
            1, "intertie", raw_relpath="intertie_plan/2024-03-31/plan.csv"
        ),
    )
    write_landing_file(tmp_path / "landing", make_raw_file_row(2, "trunk", b""))
    (tmp_path / "plan.json").write_text(feed_to_json(INTERTIE_PLAN), encoding="utf-8")
    assert run_cli("register {0}/plan.json") == 0
    assert (
        run_cli("ingest --landing {0}/landing --mode daily --date 2024-03-31 --strict")
        == EXIT_REJECTED_FILES
    )
    assert (
        "unreadable: trunk/2024-03-31/trunk.csv (2024-03-31)" in capsys.readouterr().out
    )
    log_rows = Tables(spark, f"{tmp_path}/warehouse").read(LOAD_LOG).collect()
    assert sorted((row.outcome, row.snapshot_id is None) for row in log_rows) == [
        ("failed", True),
        ("loaded", False),
    ]

    def get_row_counts():
        tables = Tables(spark, f"{tmp_path}/warehouse")
        return [
            tables.read(table).count()
            for table in (INTERTIE_PLAN.table, SOURCE_SNAPSHOT)
        ]

    assert run_cli("expire --as-of 2025-01-01 --snapshots-days 10") == 0
    assert get_row_counts() == [3, 1]
    assert (
        REPORTS["snapshot_usage"](spark, f"{tmp_path}/warehouse").first().n_facts == 3
    )
    orphan_counts_df = REPORTS["orphan_keys"](spark, f"{tmp_path}/warehouse").filter(
        "n_checked > 0"
    )
    assert [(row.table_name, row.n_orphans) for row in orphan_counts_df.collect()] == [
        ("fact_intertie_plan", 0)
    ]
    assert run_cli("expire --as-of 2025-01-01 --snapshots-days 10 --facts-days 10") == 0
    assert get_row_counts() == [0, 0]


def test_reports_are_registered_by_name():
    assert {"generation_mix", "flow_tracing", "clean_numerics"} <= REPORTS.keys()
    assert "area_prices" not in REPORTS
