import pytest

from skyledger import cli
from skyledger.sources.store import Store
from tests.building import (
    make_dataframe,
    make_raw_line,
    make_observation,
    collect_row_counts,
    write_files,
)

# Synthetic input batches; the second updates the first.
FIRST_BATCH = {
    "2018/010010-99999-2018": [
        make_raw_line(hour=0, temperature=99),
        make_raw_line(hour=1, temperature=121),
        "",
    ]
}
SECOND_BATCH = {
    "2018/010010-99999-2018": [
        make_raw_line(hour=1, temperature=1),
        make_raw_line(hour=1, temperature=105),
    ]
}


@pytest.fixture
def run(spark, tmp_path, capsys):
    write_files(tmp_path / "first", FIRST_BATCH)
    write_files(tmp_path / "second", SECOND_BATCH)
    (tmp_path / "list").write_text("010010-99999\n010014-99999\n")

    def run_command(command: str, *extra_args: str) -> list[list[str]]:
        """Run a CLI command, expanding ``@`` to the temp directory, and return the printed rows."""
        assert (
            cli.main([*command.replace("@", f"{tmp_path}/").split(), *extra_args]) == 0
        )
        table_lines = [
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        return [
            [cell.strip() for cell in line.strip("|").split("|")]
            for line in table_lines[1:]
        ]

    return run_command


def test_convert_then_analyse(spark, run, tmp_path):
    run("convert @first @store --years 2017 2018 --station-file @list")
    assert run("yearly-max @store 2016 2018 --schema") == [["2018", "010010", "121"]]
    run("yearly-max @store 2018 2018 --output @maxima")
    assert collect_row_counts(spark.read.parquet(str(tmp_path / "maxima"))) == {
        (2018, "010010", 121): 1
    }
    statement = "SELECT min(temperature) FROM valid_temperatures WHERE year = :year"
    assert run("sql @store --parameter year 2018", statement) == [["99"]]
    assert len(run("run temperature_ranks @ --show 1")) == 1
    assert len(run("run year_row_counts @ --parameter first_year 2018")) == 3


def test_upsert_compact_and_migrate(spark, run, tmp_path):
    run("convert-all @first @store @progress --layout year --compression zstd")
    assert sorted(run("upsert @second @store")) == [["kept", "1"], ["updated", "1"]]
    assert run("yearly-max @store 2018 2018") == [["2018", "010010", "105"]]
    run("replace @second @store")
    run("compact @store @compacted")
    run("to-typed @compacted @typed")
    typed_store = Store(spark, str(tmp_path / "typed"), typed=True)
    assert collect_row_counts(typed_store.read(), "hour", "temperature") == {
        (1, 105): 1
    }


def test_retire_archives_unlisted_stations(spark, run, tmp_path):
    run("convert-all @first @store @progress")
    (tmp_path / "others").write_text("010014-99999\n")
    run("retire @store @archive --keep-from 2016 --station-file @others")
    assert run("yearly-max @store 2018 2018") == []
    assert run("yearly-max @archive 2018 2018") == [["2018", "010010", "121"]]


def test_export_writes_latest_revisions_and_round_trips(spark, run, tmp_path):
    for batch in ("first", "second"):
        run(f"convert @{batch} @store --years 2018 --stations 010010-99999")
    run("export @store @exported")
    assert (tmp_path / "exported/2018/010010-99999-2018").read_text().splitlines() == [
        make_raw_line(2018, "01", "01", "00", 99),
        make_raw_line(2018, "01", "01", "01", 105),
    ]
    run("convert @exported @copy --years 2018 --stations 010010-99999 --no-shuffle")
    reimported_counts, original_counts = (
        collect_row_counts(Store(spark, str(tmp_path / name)).read())
        for name in ("copy", "store")
    )
    assert reimported_counts.total() == 2 and reimported_counts <= original_counts
    with pytest.raises(FileExistsError):
        run("export @store @exported")


def test_inspect_and_watch(spark, run, tmp_path):
    assert run("inspect @first") == [
        ["2018/010010-99999-2018", "3", "1", "2", "0", "0", "0", "0"]
    ]
    for _ in range(2):
        run("watch @first @store @quarantine @progress")
    assert Store(spark, str(tmp_path / "store")).read().count() == 2


@pytest.mark.parametrize(("job", "rows"), [("yearly-max", 1), ("late-rows", 2)])
def test_stream_resumes_from_checkpoint(spark, run, tmp_path, job, rows):
    for temperature in (99, 121):
        batch_df = make_dataframe(
            spark, "observations", [make_observation((2018, 1, 1, 0), temperature)]
        )
        batch_df.write.mode("append").parquet(str(tmp_path / "inbox"))
        output_rows = run(f"stream @inbox @table --job {job}")
    assert len(output_rows) == rows
    assert any("121" in row for row in output_rows)


@pytest.mark.parametrize(
    ("years", "message"),
    [(["2018"], "required"), (["x", "2018"], "'x'"), (["2018", "2016"], "lies after")],
)
def test_invalid_years_exit_before_spark_starts(monkeypatch, capsys, years, message):
    monkeypatch.delattr(cli, "build_session")
    with pytest.raises(SystemExit):
        cli.main(["yearly-max", "store", *years])
    assert message in capsys.readouterr().err


def test_unknown_plan_parameter_exits_before_spark_starts(monkeypatch, capsys):
    monkeypatch.delattr(cli, "build_session")
    with pytest.raises(SystemExit):
        cli.main(
            ["run", "raw_files_to_yearly_max", "data", "--parameter", "year", "2018"]
        )
    assert "['first_year', 'last_year']" in capsys.readouterr().err


def test_help_lists_plans(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "--help"])
    assert "heat_waves\n    Find spells" in capsys.readouterr().out
