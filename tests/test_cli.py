"""End-to-end CLI tests of the warehouse lifecycle. Vendor responses are synthetic."""

import json
from datetime import datetime
from itertools import count

import pytest

from tests.rows import (
    make_candle_payload,
    day,
    make_listing,
    collect_sorted_rows,
    make_response,
    update,
)
from wickline import cli
from wickline.catalog import named_commands, named_queries


@pytest.fixture
def wickline(spark, tmp_path):
    """Return a helper that runs a CLI command and collects the selected output columns."""
    output_ids = count()

    def run_command(*args, columns=()):
        output_path = str(tmp_path / f"result-{next(output_ids)}")
        cli.main([*map(str, args), "--output", output_path])
        return collect_sorted_rows(spark.read.parquet(output_path), *columns)

    return run_command


@pytest.fixture
def fetched(tmp_path):
    """Write JSON Lines inputs with both string and nested-object payloads, and return their directory."""
    tables = {
        "raw_listings": [make_listing(1, 1, "A"), make_listing(2, 1, "B")],
        "raw_profiles": [
            make_response(1, 1, "A", {"name": "Ant"}),
            make_response(2, 1, "B", '{"name": "cut o'),
        ],
        "raw_candles": [
            make_response(1, 1, "A", None)
            | {"payload": make_candle_payload((day(0), 2.0), (day(1), 1.0))}
        ],
        "candle_updates": [update(1, 1, "A", day(0), 5.0)],
    }
    input_dir = tmp_path / "input"
    input_dir.mkdir()
    for name, rows in tables.items():
        (input_dir / f"{name}.json").write_text(
            "\n".join(json.dumps(row, default=datetime.isoformat) for row in rows)
        )
    return input_dir


def test_warehouse_lifecycle_end_to_end(wickline, fetched, tmp_path, capsys):
    warehouse = tmp_path / "warehouse"
    export_dir = tmp_path / "export"
    highs_sql = "SELECT high_52wk FROM candles_52wk UNION ALL SELECT high_52wk FROM calculate_candles_52wk"
    assert wickline("init", warehouse, columns=["row_count"]) == [(0,)] * 4
    cli.main(["start_run", str(warehouse), "--now", "2023-01-05"])
    assert capsys.readouterr().out == "1\n"
    assert wickline("load", fetched, warehouse, "--now", "2023-01-05") == [
        (1, "candles", 2, 2),
        (1, "company_profiles", 1, 1),
        (1, "stocks", 2, 2),
    ]
    requests = wickline(
        "plan",
        warehouse,
        "--now",
        "2023-01-12",
        "--limit",
        1,
        columns=["from_epoch", "to_epoch"],
    )
    assert requests == [(day(1, 1).timestamp(), day(9).timestamp())]
    assert wickline("export", warehouse, export_dir) == [("insert", 2)]

    assert wickline("merge", fetched, warehouse) == [("update", 1)]
    assert wickline("sql", warehouse, highs_sql) == [(5.0,)] * 4
    assert wickline("export", warehouse, export_dir) == [("update", 1)]
    assert wickline("backfill", fetched, warehouse, "2023-01-01", "2023-01-31") == [
        ("noop", 1),
        ("update", 1),
    ]

    cli.main(["purge", str(warehouse), "2024-01-01"])
    cli.main(["compact", str(warehouse)])
    assert wickline("check", warehouse) == []
    assert (
        wickline("run", "candles_52wk", warehouse, columns=["high_52wk"])
        == [(2.0,)] * 2
    )


def test_nonexistent_warehouse_path_raises(wickline, tmp_path):
    with pytest.raises(FileNotFoundError, match="no warehouse"):
        wickline("check", tmp_path / "nowhere")


def test_help_lists_every_command_and_query(capsys):
    for args, names in (
        (["--help"], named_commands()),
        (["run", "--help"], named_queries()),
    ):
        with pytest.raises(SystemExit):
            cli.main(args)
        assert set(names) <= set(capsys.readouterr().out.split())
