"""CLI tests for the corpus jobs, using a synthetic token file and WARC archive."""

import numpy as np
import pytest

from saleyard import cli
from saleyard.llm import queries
from saleyard.llm.files import list_files
from saleyard.llm.warc import read_warc
from saleyard.llm.window_network import Network
from saleyard.sources import outputs
from tests.llm.test_warc import HTML, PAGE, TEXT, build_http_response, build_warc_record


@pytest.fixture
def run(spark, tmp_path, out_dir, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_job(filename, content, job, *options):
        (input_dir := tmp_path / "files").mkdir()
        (input_dir / filename).write_bytes(content)
        cli.main([job, str(input_dir), "--save-to", out_dir, *options], [queries])
        return outputs.load(spark, out_dir)

    return run_job


def test_parses_nested_config_from_json_option():
    training_json = '{"epochs": 2, "network": {"hidden": 64}}'
    args = cli.build_parser([queries]).parse_args(
        ["pseudo_likelihoods", "d", "--training", training_json]
    )
    assert (args.training.epochs, args.training.network) == (2, Network(hidden=64))


def test_counts_tokens_per_document_in_token_file(run):
    tokens = np.array([5, 5, 9, 5, 9], "<u2").tobytes()
    counts_df = run("a.bin", tokens, "token_file_counts", "--separator", "9")
    assert sorted(counts_df.select("doc_no", "n_tokens").collect()) == [(0, 2), (1, 1)]


def test_converts_warc_archive_to_text(spark, run):
    archive = build_warc_record("page", build_http_response([HTML], PAGE.encode()))
    output_dirs = dict(run("a.warc", archive, "archive_derivatives").collect())
    (converted,) = read_warc(list_files(spark, output_dirs["conversion"])).collect()
    assert converted.block.decode() == TEXT
