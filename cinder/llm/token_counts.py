"""Token counts of whole texts under a byte-fallback BPE vocabulary.

No piece of such a vocabulary has a space after another character, and none holds a line break.
So a text can be cut before every run of spaces and around every line break, and the tokens of
the parts add up to those of the text.  Which parts are a single token is established once from
the vocabulary; only the others are merged by the tokenizer, each distinct one once.
"""

from __future__ import annotations

import os
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.sources.tables import read_table

_PARTS = re.compile(r"\n| *[^ \n]+| +")
# Results kept per Python worker, and the longest part worth keeping.
_KEPT, _KEPT_LENGTH = 500_000, 64
CONTEXT = 4096


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PartCounts(dict):
    """Tokens of each part of a text; a missing part is merged by the tokenizer."""

    def __init__(self, model: bytes, single: list[str] | None = None):
        from sentencepiece import SentencePieceProcessor

        self.encode = SentencePieceProcessor(model_proto=model).encode
        self.merged = 0
        super().__init__(dict.fromkeys(single or (), 1))

    def count(self, part: str) -> int:
        """The tokenizer puts a space before a text, so the part's own first space is left to it."""
        if part[0] == " ":
            return len(self.encode(part[1:])) if len(part) > 1 else 1
        return len(self.encode("\n" + part)) - 2

    def __missing__(self, part: str) -> int:
        n = self.count(part)
        if len(part) <= _KEPT_LENGTH and self.merged < _KEPT:
            self.merged += 1
            self[part] = n
        return n

    def of(self, text: str | None) -> int:
        if not text:
            return 0
        return sum(map(self.__getitem__, _PARTS.findall(" " + text.replace("▁", " "))))


def single_tokens(model: bytes) -> list[str]:
    """Parts of a text that are one token, proved by encoding every piece of the vocabulary alone.

    Raises ValueError if the vocabulary has a piece that a cut between parts would divide.
    """
    from sentencepiece import SentencePieceProcessor

    vocabulary, counts = SentencePieceProcessor(model_proto=model), PartCounts(model)
    pieces = [vocabulary.id_to_piece(i) for i in range(vocabulary.get_piece_size())
              if not (vocabulary.is_byte(i) or vocabulary.is_control(i) or vocabulary.is_unknown(i))]
    if any(re.search("[^▁]▁|\n", piece) for piece in pieces):
        raise ValueError("a piece of this vocabulary crosses a space or a line break")
    parts = [piece.replace("▁", " ") for piece in pieces]
    return ["\n", *(part for part in parts if counts.count(part) == 1)]


def n_tokens(spark: SparkSession, text: Column, model_path: str) -> Column:
    """Number of tokens the model at ``model_path`` gives for ``text``; 0 for a null.

    The driver reads the model file and sends its content to the executors.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    shared = spark.sparkContext.broadcast((model, single_tokens(model)))
    counts: list[PartCounts] = []

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        if not counts:
            counts.append(PartCounts(*shared.value))
        return pa.array([counts[0].of(t.as_py()) for t in texts], pa.int64())

    return count(text)


def document_token_counts(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    documents = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    counted = documents.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        n_tokens(spark, F.col("text"), model_path or default_model()).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT)
