"""Test that saved corpus job outputs can be reloaded and reused. All text is synthetic."""

import pytest
from pyspark.sql.functions import explode, size

from saleyard.llm import queries
from saleyard.llm.masked_lm import TrainingConfig
from saleyard.llm.model_files import load_fields, save_fields
from saleyard.sources import outputs
from saleyard.sources.tables import local_table
from tests.conditions import stopped_at
from tests.llm.corpus import to_multiset, generate_text, table

# A synthetic toxic phrase and a fake phone number.
ENDINGS = [" You wumpus, you snarfle!", " Call 555-010-2233.", ""]
ROWS = [(i, generate_text(40 + i, i) + ENDINGS[i % 3]) for i in range(120)] + [
    (None, None),
    (-1, ""),
]


def approx_row(row):
    """Wrap floats in pytest.approx, since the network's float32 rounding varies by batch."""
    return [
        pytest.approx(value, rel=1e-7) if isinstance(value, float) else value
        for value in row
    ]


@pytest.fixture(scope="module")
def unlabelled_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("unlabelled")
    table(spark, ROWS).write.parquet(f"{data_dir}/documents.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def labelled_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("labelled")
    table(spark, [*ROWS, (500, generate_text(900, 500))]).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [(i, int(i % 3 == 0)) for i in range(120)]
    local_table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize(
    ("job", "name", "options"),
    [
        (queries.toxicity_scores, "toxicity_model", {}),
        (queries.personal_data, "span_model", {}),
        (
            queries.pseudo_likelihoods,
            "language_model",
            {"training": TrainingConfig(shortlist=200)},
        ),
    ],
)
def test_reloaded_model_matches_fitted_model_predictions(
    spark, labelled_dir, unlabelled_dir, out_dir, job, name, options
):
    fitted_results = job(spark, labelled_dir, out_dir=out_dir, **options).collect()
    reloaded_results = job(
        spark, unlabelled_dir, model_dir=f"{out_dir}/{name}"
    ).collect()
    expected = {
        row.doc_id: approx_row(row) for row in fitted_results if row.doc_id != 500
    }
    assert {row.doc_id: [*row] for row in reloaded_results} == expected and len(
        reloaded_results
    ) == len(ROWS)
    assert len({row[-1] for row in reloaded_results}) > 1


def test_crash_during_save_preserves_previous_model(spark, out_dir):
    save_fields(spark, out_dir, {"fit": 1}, counts=spark.range(1))
    with stopped_at("v000002"):
        save_fields(spark, out_dir, {"fit": 2}, counts=spark.range(2))
    saved = load_fields(spark, out_dir, "counts")
    assert (saved["fit"], saved["counts"].count()) == (1, 1)


def test_written_shards_match_assignment(spark, unlabelled_dir, out_dir):
    assignments_df = queries.shard_assignment(
        spark, unlabelled_dir, n_shards=3, out_dir=out_dir
    )
    written_df = outputs.load(spark, f"{out_dir}/shards").select("doc.doc_id", "shard")
    assert to_multiset(written_df.collect()) == to_multiset(
        assignments_df.select("doc_id", "shard").collect()
    )


def test_written_sequences_match_packing_plan(spark, unlabelled_dir, out_dir):
    plan_df = queries.packed_sequences(
        spark, unlabelled_dir, lengths=[128, 512], out_dir=out_dir
    )
    sequences_df = outputs.load(spark, f"{out_dir}/sequences")
    written_rows = sequences_df.select(
        "sequence_id", explode("starts"), size("input_ids")
    ).collect()
    assert to_multiset(written_rows) == to_multiset(
        plan_df.select("sequence_id", "position", "capacity").collect()
    )


def test_bands_fitted_on_trusted_dir_accept_similar_documents(
    spark, labelled_dir, unlabelled_dir
):
    results_df = queries.quality_verdicts(
        spark, labelled_dir, trusted_dir=unlabelled_dir
    )
    assert {row.doc_id for row in results_df.collect() if not row.kept} == {None, -1}
