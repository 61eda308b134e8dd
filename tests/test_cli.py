import pytest

from reelworks import cli
from tests.compare import rows


@pytest.fixture(autouse=True)
def use_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_passes_run_date_and_options_to_job(spark, export, tmp_path):
    export.add("viewings", {})
    result_path = str(tmp_path / "result")
    options = [
        "--run-date",
        "2024-12-01",
        "--option",
        "wrap=true",
        "--save",
        result_path,
    ]
    cli.main(["activity_extremes", "--input", export.path, *options])
    assert ("busiest_month", 3, 1) in rows(spark.read.parquet(result_path))


def test_rejects_unknown_option(export, capsys):
    with pytest.raises(SystemExit):
        cli.main(["chart_rating", "--input", export.path, "--option", "colour=1"])
    assert "no option colour" in capsys.readouterr().err
