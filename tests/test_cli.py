"""Test the command-line interface."""

from pathlib import Path

import pytest

from saleyard import cli
from saleyard.models.boosting import Boosting
from saleyard.sources import outputs


def parse_args(*argv):
    return cli.build_parser().parse_args(argv)


def test_parses_options_into_typed_settings():
    scrape_args = parse_args(
        "scrape_batches", "data", "--batch-size", "5", "--searches", '["Arena"]'
    )
    assert (scrape_args.batch_size, scrape_args.searches, scrape_args.start_offset) == (
        5,
        ["Arena"],
        0,
    )
    car_args = parse_args(
        "car_holdout_validation", "data", "--settings", '{"n_trees": 7}'
    )
    assert (car_args.settings.n_trees, car_args.settings.depth) == (7, 6)
    compare_args = parse_args(
        "compare_model_settings", "data", "--candidates", '{"a": {"depth": 3}}'
    )
    assert compare_args.candidates == {"a": Boosting(depth=3)}


@pytest.mark.parametrize("settings", ['{"colour": 1}', '{"depth": 0}', "[1]", "{"])
def test_invalid_settings_exit_with_usage_error(settings, capsys):
    with pytest.raises(SystemExit):
        parse_args("train_price_model", "data", "--settings", settings)
    assert "argument --settings" in capsys.readouterr().err


def test_every_job_has_help_and_readme_entry(capsys):
    parser = cli.build_parser()
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    for name in cli.discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert name in capsys.readouterr().out
        assert f"`{name}`" in readme
    assert "70% of" in parser.format_help()


def test_runs_job_and_saves_result(spark, awkward_dir, out_dir, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(["top_terms", awkward_dir, "--size", "3", "--save-to", out_dir])
    assert outputs.load(spark, out_dir).count() == 3
