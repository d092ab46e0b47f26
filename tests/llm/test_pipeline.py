"""End-to-end tests that each pipeline stage's output feeds the next. All text is synthetic."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from saleyard.sources import outputs
from saleyard.sources.tables import local_table
from tests.llm.corpus import edge_case_rows, generate_text, table

BENCHMARK_ITEM = (
    "Which of the four seasons follows the winter in the northern half of the world"
)


@pytest.fixture
def run(spark, tmp_path, out_dir, monkeypatch, span_model):
    monkeypatch.setattr(corpus_pipeline, "default_model", lambda _: span_model)

    def run_pipeline(docs_df):
        docs_df.write.parquet(f"{tmp_path}/documents.parquet")
        benchmark_df = local_table(
            spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
        )
        benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
        return corpus_pipeline.run(spark, str(tmp_path), out_dir)

    return run_pipeline


def test_each_stage_consumes_previous_stage_output(spark, run, out_dir, tokenizer):
    texts = {
        1: generate_text(900, 1),
        2: generate_text(900, 1) + " end",
        3: "buy now " * 50,
        4: f"{generate_text(50, 4)} {BENCHMARK_ITEM}? {generate_text(50, 5)}",
        5: f"{generate_text(50, 6)} Ask jo@example.com.",
    }
    docs_df = table(spark, [*texts.items(), *edge_case_rows()]).withColumn(
        "n_chars", length("text")
    )
    chunks_df = run(docs_df)

    stage_dfs = [
        outputs.load(spark, f"{out_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    ids_by_stage = [
        sorted(row.doc_id or 0 for row in df.select("doc_id").collect())
        for df in stage_dfs
    ]
    assert ids_by_stage[0] == [0, 1, 2, 4, 5, 9005, 9006, 9006, 9006, 9007]
    assert (
        ids_by_stage[1]
        == ids_by_stage[2]
        == ids_by_stage[3]
        == [0, 1, 4, 5, 9005, 9006]
    )

    final_docs = {row.doc_id: row for row in stage_dfs[-1].collect()}
    assert final_docs[1].text == texts[1]
    assert final_docs[4].text == texts[4].replace(BENCHMARK_ITEM, "\n")
    assert final_docs[5].text == texts[5].replace("jo@example.com", "[EMAIL]")
    assert all(row.n_chars == len(row.text) for row in final_docs.values())
    encode = tokenizer.encoder()
    token_counts = dict(chunks_df.groupBy("doc_id").sum("n_tokens").collect())
    assert token_counts == {
        doc_id: len(encode(row.text)) for doc_id, row in final_docs.items()
    }


def test_sequences_contain_cleaned_text(spark, run, out_dir, tokenizer):
    texts = {
        1: f"{generate_text(50, 4)} {BENCHMARK_ITEM}? {generate_text(50, 5)}",
        2: f"{generate_text(50, 6)} Ask jo@example.com.",
    }
    chunks = run(table(spark, list(texts.items()))).collect()
    sequences_df = outputs.load(spark, f"{out_dir}/sequences")
    tokens_by_sequence = dict(sequences_df.select("sequence_id", "input_ids").collect())
    encode = tokenizer.encoder()
    assert sorted(chunk.doc_id for chunk in chunks) == [1, 2]
    for chunk in chunks:
        cleaned = (
            texts[chunk.doc_id]
            .replace(BENCHMARK_ITEM, "\n")
            .replace("jo@example.com", "[EMAIL]")
        )
        assert tokens_by_sequence[chunk.sequence_id][chunk.position :][
            : chunk.n_tokens
        ] == list(encode(cleaned))


def test_empty_corpus_returns_no_rows(spark, run):
    assert run(table(spark, [])).collect() == []
