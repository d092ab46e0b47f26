"""Test the block-wise separator scan against a sequential reference at several block sizes."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit, substring_index, url_decode

from saleyard.llm.files import list_files
from saleyard.llm.token_counts import count_tokens, token_totals
from saleyard.sources.tables import local_table
from tests.llm.corpus import to_multiset

EOS_TOKEN_ID = 0x0102

# When adjacent, 0x0200 and 0x0001 contain the separator's bytes, but not at a token boundary.
FILES = {
    "random.bin": random.Random(1).choices([EOS_TOKEN_ID, 7, 0x0200, 0x0001], k=500),
    "long and open 100%.bin": [5] * 300 + [EOS_TOKEN_ID] + [5] * 99,
    "only separators.bin": [EOS_TOKEN_ID] * 9,
    "no separator.bin": [5] * 21,
    "empty.bin": [],
}


def split_documents(file_name, tokens):
    start, doc_index = 0, 0
    for offset, token in enumerate(tokens):
        if token == EOS_TOKEN_ID:
            yield file_name, doc_index, start, offset - start, True
            start, doc_index = offset + 1, doc_index + 1
    if start < len(tokens):
        yield file_name, doc_index, start, len(tokens) - start, False


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 7), (">u4", 4096)]
)
def test_counts_tokens_across_block_boundaries(spark, tmp_path, dtype, block_tokens):
    for name, tokens in FILES.items():
        (tmp_path / name).write_bytes(np.array(tokens, dtype).tobytes() + b"\x02")
    files_df = list_files(spark, str(tmp_path))
    nulls_df = local_table(
        spark, [(None, 8), ("nowhere", None)], files_df.schema.toNullable()
    )
    input_df = (
        files_df.union(files_df).union(nulls_df).withColumn("first", lit("clash"))
    )
    counts_df = count_tokens(input_df, EOS_TOKEN_ID, dtype, block_tokens)

    actual_df = counts_df.withColumn(
        "file", url_decode(substring_index("file", "/", -1))
    )
    expected = [
        row for name, tokens in FILES.items() for row in split_documents(name, tokens)
    ]
    assert to_multiset(actual_df.collect()) == to_multiset(expected)
    total = token_totals(counts_df).filter("file IS NULL").first()
    assert total[1:4] == (len(expected), sum(row[3] for row in expected), 300)


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert count_tokens(list_files(spark, str(tmp_path)), EOS_TOKEN_ID).collect() == []
