import os

from tests.support import values
from touchline import cli
from touchline.plans import tables

HEADER = "Date,HomeTeam,AwayTeam,FTHG,FTAG,FTR\n"


def test_pipeline_runs_end_to_end_and_applies_corrections(warehouse, tmp_path):
    season_file = tmp_path / "files" / "9394" / "E0.csv"
    league_file = tmp_path / "leagues.csv"
    season_file.parent.mkdir(parents=True)
    season_file.write_text(
        HEADER + "14/08/93,Alder,Birch,1,0,H\n21/08/93,Birch,Alder,0,0,X\n"
    )
    os.utime(season_file, (0, 0))
    league_file.write_text(
        "league_code,league_name,country,tier\nE0,Top League,Ardland,1\n"
    )
    warehouse_args = ["--warehouse", warehouse.root.uri]
    file_args = ["--files", str(tmp_path / "files")]

    def read_standings() -> list[tuple]:
        return values(
            warehouse.read(tables.LEAGUE_TABLES), "position", "team", "total_points"
        )

    assert (
        cli.main(
            [
                "run",
                *warehouse_args,
                *file_args,
                "--leagues",
                str(league_file),
                "--strict",
            ]
        )
        == cli.EXIT_CHECKS_FAILED
    )
    assert read_standings() == [(1, "Alder", 3), (2, "Birch", 0)]
    assert values(warehouse.read(tables.LEAGUES), "league_code", "tier") == [("E0", 1)]
    assert cli.main(["refresh", *warehouse_args]) == 0

    season_file.write_text(
        HEADER + "14/08/93,Alder,Birch,1,2,A\n21/08/93,Birch,Alder,0,0,D\n"
    )
    assert (
        cli.main(["load", *warehouse_args, *file_args])
        == cli.main(["refresh", *warehouse_args])
        == 0
    )
    assert read_standings() == [(1, "Birch", 4), (2, "Alder", 1)]
    assert (
        cli.main(["build", *warehouse_args])
        == cli.main(["check", *warehouse_args, "--strict"])
        == 0
    )
    assert read_standings() == [(1, "Birch", 4), (2, "Alder", 1)]


def test_checks_pass_after_refresh_without_build(warehouse, tmp_path):
    (tmp_path / "files" / "9394").mkdir(parents=True)
    (tmp_path / "files" / "9394" / "E0.csv").write_text(
        HEADER + "14/08/93,Alder,Birch,1,0,H\n"
    )
    for command in (
        ["load", "--files", str(tmp_path / "files")],
        ["refresh"],
        ["check", "--strict"],
    ):
        assert cli.main([*command, "--warehouse", warehouse.root.uri]) == 0
    assert warehouse.read(tables.QUALITY_REPORT).count() == 15


def test_runs_query_by_name(spark, small_dir, tmp_path):
    assert (
        cli.main(
            [
                "query",
                "load_summary",
                "--data",
                small_dir,
                "--output",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert {
        row.level for row in spark.read.parquet(str(tmp_path / "result")).collect()
    } == {"feed", "file", "total"}
