"""A byte-level BPE tokenizer from a published vocabulary, usable inside tasks."""

import base64
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, IntegerType, LongType

from saleyard.llm.texts import chunk_texts

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# How byte-level BPE vocabularies of this family split text ahead of merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The pattern's matcher runs out of stack on far longer runs of white space than this.
_MAX_WHITESPACE_RUN = 100_000
_LONG_WHITESPACE = re.compile(rf"(?<!\s)(\s{{{_MAX_WHITESPACE_RUN},}})")


@dataclass(frozen=True)
class Tokenizer:
    """The content of a rank file. It travels with the tasks, so executors need no copy of it."""

    rank_file: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str | None = None) -> "Tokenizer":
        """Read a rank file, by default ``DEFAULT_VOCABULARY`` in the folder ``$TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        with open(path, "rb") as file:
            return cls(file.read())

    @property
    def end_of_document(self) -> int:
        """The first id after the vocabulary, which no text produces."""
        return max(map(int, self.rank_file.split()[1::2])) + 1

    def encoder(self) -> Callable[[str | None], list[int]]:
        """A function from a whole text to its ids, closed by the end-of-document id.

        Null counts as empty. A run of over 100,000 blanks is encoded in parts of that length.
        """
        fields = self.rank_file.split()
        ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        bpe = tiktoken.Encoding(
            "bpe", pat_str=self.pattern, mergeable_ranks=ranks, special_tokens={}
        )

        def encode(text: str | None) -> list[int]:
            if len(text or "") <= _MAX_WHITESPACE_RUN:
                return bpe.encode_ordinary(text or "") + [bpe.n_vocab]
            ids = []
            for part in filter(None, _LONG_WHITESPACE.split(text)):
                step = _MAX_WHITESPACE_RUN if part.isspace() else len(part)
                for start in range(0, len(part), step):
                    ids += bpe.encode_ordinary(part[start : start + step])
            return ids + [bpe.n_vocab]

        return encode

    def ids(self, text: Column | str) -> Column:
        """The ids of each text, as :meth:`encoder` gives them. Broken UTF-8 is read as U+FFFD."""
        return self._apply(text, list, ArrayType(IntegerType()))

    def length(self, text: Column | str) -> Column:
        """The number of :meth:`ids` of each text."""
        return self._apply(text, len, LongType())

    def _apply(self, text: Column | str, finish: Callable, result: DataType) -> Column:
        arrow_type = to_arrow_type(result)

        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = self.encoder()
            for batch in batches:
                texts = (
                    text.decode(errors="replace")
                    for chunk in chunk_texts(batch)
                    for text in chunk
                )
                yield pa.array(
                    [pa.scalar(finish(encode(text)), arrow_type) for text in texts]
                )

        return arrow_udf(encode_batches, result)(text)
