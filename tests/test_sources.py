"""Tests for raw file readers and atomic writes. The malformed files are synthetic."""

import csv
import io
import random
from pathlib import Path
from unittest import mock

import pytest

from saleyard import session
from saleyard.operators.ordering import first_per_key
from saleyard.plans import describing, loading
from saleyard.sources import csv_batches, outputs, term_lists, text_files
from saleyard.sources.batch_store import read_ad_batches
from saleyard.sources.keyed_table import KeyedTable
from saleyard.sources.schemas import SchemaMismatchError
from saleyard.sources.tables import fingerprint, local_table, read_table
from tests import builders
from tests.conditions import stopped_at

FILES_SCHEMA = "file_name string, body string"


def parse_csv_batch(spark, body):
    return csv_batches.parse_batches(
        local_table(spark, [("a.csv", body)], FILES_SCHEMA)
    )


def test_csv_fields_round_trip_from_csv_writer(spark):
    texts = [
        'a "b", c',
        "two\nlines\r\n\n",
        "back\\",
        " padded ",
        '"',
        '""',
        'x,"\n' * 100_000,
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [("desc", ""), *((text, i) for i, text in enumerate(texts))]
    )
    records = csv_batches.loaded_records(
        parse_csv_batch(spark, buffer.getvalue())
    ).collect()
    assert [(row.src_id, row.description) for row in records] == list(enumerate(texts))


def test_csv_parser_matches_csv_reader_on_fuzzed_input(spark):
    rng = random.Random(1)
    tokens = ['"', '""', ",", ",", "\n", "\r\n", "a", " ", "\\", "é"]
    bodies = {
        "color,zip,desc\n" + "".join(rng.choices(tokens, k=20)) for _ in range(3000)
    }
    expected = {
        (body, record_no, *(field or None for field in record))
        for body in bodies
        for record_no, record in enumerate(
            filter(None, csv.reader(io.StringIO(body, newline="")))
        )
        if record_no > 0 and len(record) == 3
    }
    parsed_df = csv_batches.parse_batches(
        local_table(spark, zip(bodies, bodies), FILES_SCHEMA)
    )
    columns = ["file_name", "record_no", "color", "zip", "description"]
    assert (
        set(csv_batches.loaded_records(parsed_df).select(columns).collect()) == expected
    )


def test_malformed_records_preserve_record_number_and_raw_text(spark):
    parsed_df = parse_csv_batch(
        spark, ',id,desc\n1,1\n\n2,2,5" tall\n3,3,a,b\n4,"cut\nshort'
    )
    loaded_df = csv_batches.loaded_records(parsed_df).select("record_no", "description")
    assert loaded_df.collect() == [(2, '5" tall')]
    malformed_df = csv_batches.malformed_records(parsed_df).drop("file_name")
    assert malformed_df.collect() == [(1, "1,1"), (3, "3,3,a,b"), (4, '4,"cut\nshort')]


def test_reads_directory_recursively_with_glob_filter(
    spark, empty_dir, tmp_path, out_dir
):
    input_dir = tmp_path / "in put"
    (input_dir / "old").mkdir(parents=True)
    for name in ("a+b %41.csv", "old/c.csv", "notes.txt"):
        (input_dir / name).write_text(",id\n1,1\n2\n")
    loaded_df = loading.load_csv_batches(
        spark, empty_dir, files_dir=str(input_dir), out_dir=out_dir
    )
    assert sorted(row.file_name for row in loaded_df.collect()) == [
        "a+b %41.csv",
        "old/c.csv",
    ]
    assert outputs.load(spark, f"{out_dir}/csv_quarantine").count() == 2


def test_unpack_round_trips_file_names_without_path_traversal(spark, tmp_path):
    names = [
        "../up.txt",
        "/root.txt",
        "_a/.b.txt",
        "a//b/",
        "[x]*~.txt",
        "é:1",
        "",
        "z.gz",
    ]
    archive_df = local_table(
        spark, [(name, f"body of {name}") for name in names], FILES_SCHEMA
    )
    unpacked_dir = text_files.unpack(archive_df, str(tmp_path / "files"), ".txt")
    restored_df = text_files.restore_file_names(
        text_files.read_files(spark, unpacked_dir, "*.txt")
    )
    assert sorted(restored_df.collect()) == sorted(archive_df.collect())
    assert [path.name for path in tmp_path.iterdir()] == ["files"]


def test_rejects_batches_with_mismatched_schema(spark, awkward_dir, out_dir):
    ads_df = read_table(spark, awkward_dir, "scraped_ads")
    ads_df.withColumn("price", ads_df.price.cast("string")).drop("age").write.parquet(
        out_dir
    )
    with pytest.raises(
        SchemaMismatchError, match="price: expected bigint.*age: expected double"
    ):
        read_ad_batches(spark, out_dir)


def test_supports_large_lookup_lists(spark, tmp_path):
    stop_words = [{"pos": i, "kind": "stop", "term": f"w{i}"} for i in range(20_001)]
    breeds = [{"pos": i, "breed": f"Breed {i}"} for i in range(20_001)]
    groups = [
        {"breed": f"Breed {i}", "breed_group": f"Group {i % 7}"} for i in range(30_000)
    ]
    texts = {2: "w0 calm w20000 calm w20001", 3: "w7", 4: ""}
    ads = [
        builders.make_ad(i, i, breed="Breed 20000", description=text)
        for i, text in texts.items()
    ]
    lookup_tables = {"word_lists": stop_words, "breeds": breeds, "breed_groups": groups}
    data_dir = builders.write_tables(tmp_path, scraped_ads=ads, **lookup_tables)
    top_terms = describing.approx_top_terms(spark, data_dir).collect()
    assert sorted(top_terms) == [("calm", 2, 3), ("w20001", 1, 3)]
    assert term_lists.read_breeds(spark, data_dir).groups["Breed 20000"] == "Group 1"


def test_fingerprint_changes_when_files_change(spark, tmp_path):
    data_dir = builders.write_tables(tmp_path)
    before = fingerprint(spark, data_dir, ["scraped_ads"])
    assert fingerprint(spark, data_dir, ["scraped_ads"]) == before
    builders.write_tables(tmp_path, scraped_ads=[builders.make_ad(1, 1)])
    assert fingerprint(spark, data_dir, ["scraped_ads"]) != before


def test_interrupted_overwrite_preserves_previous_version(spark, out_dir):
    outputs.overwrite_table(spark.range(3), out_dir)
    with stopped_at("v000002"):
        outputs.overwrite_table(spark.range(5), out_dir)
    assert outputs.load(spark, out_dir).count() == 3
    outputs.overwrite_table(spark.range(2), out_dir)
    assert outputs.load(spark, out_dir).count() == 2


def test_partition_append_is_idempotent(spark, out_dir):
    for part in (0, 1, 1):
        outputs.append_idempotent(spark.range(3), out_dir, part)
    with stopped_at("part=2"):
        outputs.append_idempotent(spark.range(3), out_dir, 2)
    assert outputs.read_parts(spark, out_dir, "id bigint").count() == 6


def test_publish_fails_on_concurrent_write(spark, out_dir):
    def write_with_conflict(staging_dir):
        Path(staging_dir).mkdir()
        (Path(out_dir) / "theirs").mkdir(parents=True)

    with pytest.raises(OSError, match="another run"):
        outputs.publish(spark, out_dir, write_with_conflict)


def test_upserts_write_deltas_until_snapshot_threshold(spark, out_dir):
    def make_df(*rows):
        return local_table(spark, rows, "id bigint, version int")

    def keep_earliest_version(df):
        return first_per_key(df, ["id"], ["version"])

    table = KeyedTable(spark, out_dir, make_df().schema, keep_earliest_version)
    table.merge(make_df((1, 5), (2, 5), (7, 5), (8, 5)), 0)
    table.merge(make_df((1, 4), (2, 6), (3, 6)), 1)
    table.merge(make_df((9, 9)), 1)
    assert dict(table.read().collect()) == {1: 4, 2: 5, 3: 6, 7: 5, 8: 5}
    for part, row in enumerate([(7, 1), (8, 9), (3, 2)], start=2):
        table.merge(make_df(row), part)
    assert dict(table.read().collect()) == {1: 4, 2: 5, 3: 2, 7: 1, 8: 5}
    rows_per_partition = dict(
        spark.read.parquet(out_dir).groupBy("part").count().collect()
    )
    assert rows_per_partition == {0: 4, 1: 3, 2: 1, 3: 5, 4: 1}
    assert {Path(path).parent.name for path in table.read().inputFiles()} == {
        "part=3",
        "part=4",
    }


def test_temporary_dir_is_deleted_on_context_exit(spark):
    with outputs.temporary_dir(spark) as temp_dir:
        outputs.overwrite_table(spark.range(1), temp_dir)
    assert not outputs.exists(spark, temp_dir)


def test_scratch_dir_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in outputs.scratch_dir(spark)


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_spark = mock.Mock()
    cluster_spark.sparkContext.master = "yarn"
    cluster_spark.sparkContext.getCheckpointDir.return_value = (
        cluster_spark.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_dir(cluster_spark)
