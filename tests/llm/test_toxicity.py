"""Test the compression-based toxicity classifier on held-out documents."""

import os
import random
from zlib import crc32

import pytest

from saleyard.llm import queries
from saleyard.llm.toxicity import Training, score_toxicity, train_dictionaries
from saleyard.sources.tables import local_table
from tests.llm.corpus import to_multiset, edge_case_rows, generate_text, table

# Synthetic placeholders for toxic terms.
INSULTS = ["grot", "blatherskite", "snarfle", "wumpus", "dränk"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)

    def generate_document(doc_id):
        words = generate_text(rng.randint(40, 300), doc_id).split()
        for _ in range((doc_id % 4 == 0) * (2 + len(words) // 50)):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        return " ".join(words)

    return [(doc_id, generate_document(doc_id)) for doc_id in range(600)]


def create_labels_df(spark, labels):
    return local_table(spark, labels, "doc_id long, toxic int, text string")


def test_classifies_unseen_documents_using_full_text(spark, rows):
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    labels += [
        (0, 0),
        (4, 1),
        (401, None),
        (None, 1),
        (7777, 1),
        (9001, 0),
        (9002, 0),
        (9006, 0),
    ]
    toxic_suffix_row = (
        700,
        generate_text(2000, 700)
        + " ".join([" GROT! snarfle", generate_text(9, 1)] * 40),
    )
    docs_df = table(
        spark, [*rows, *edge_case_rows(), toxic_suffix_row, (701, rows[8][1])]
    )
    scored = score_toxicity(
        docs_df, create_labels_df(spark, labels), Training(dictionary_bytes=1024)
    ).collect()
    assert to_multiset((row.doc_id,) for row in scored) == to_multiset(
        docs_df.select("doc_id").collect()
    )

    scores = {row.doc_id: row.score for row in scored}
    assert all(0 <= score <= 1 for score in scores.values())
    assert (
        sum((scores[doc_id] >= 0.3) != (doc_id % 4 == 0) for doc_id in range(400, 600))
        <= 2
    )
    assert scores[700] > 0.9 and scores[701] == scores[8]
    assert max(scores[doc_id] for doc_id, _ in edge_case_rows()) < 0.1


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, rows):
    labels_df = create_labels_df(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows]
    )
    docs_df = table(spark, rows)
    settings = Training(toxic_rows=60, ordinary_rows=200, n_folds=2)
    model = train_dictionaries(docs_df, labels_df, settings)
    assert model == train_dictionaries(docs_df.repartition(5), labels_df, settings)
    assert all(non_toxic != toxic for non_toxic, toxic in model.pairs)
    tiny_sample_model = train_dictionaries(
        docs_df, labels_df, Training(sample_bytes=10)
    )
    assert all(non_toxic == toxic for non_toxic, toxic in tiny_sample_model.pairs)


def test_handles_empty_documents_or_labels_table(spark):
    assert (
        score_toxicity(table(spark, []), create_labels_df(spark, [(1, 1)])).collect()
        == []
    )
    (row,) = score_toxicity(
        table(spark, [(1, "some words")]), create_labels_df(spark, [])
    ).collect()
    assert row.score < 0.1


def test_toxicity_job_detects_held_out_toxic_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels_df = queries.corpus_table(spark, data_dir, "labels")
    scored = (
        queries.toxicity_scores(spark, data_dir).join(labels_df, "doc_id").toPandas()
    )
    assert list(scored.held_out) == [
        crc32(str(i).encode()) % 4 == 2 for i in scored.doc_id
    ]
    assert list(scored.predicted) == list(scored.score >= 0.3)
    held_out = scored[scored.held_out]
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.9
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.01
    assert held_out.score.mean() == pytest.approx(held_out.toxic.mean(), abs=0.02)
