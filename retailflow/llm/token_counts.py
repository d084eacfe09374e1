"""Token counts per document without writing out token ids.

A document is a table of piece frequencies.  Each distinct piece of a batch is
encoded once, its token count is joined to the frequencies, and the products are
summed.  Documents never leave the task that reads them, so nothing is shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.llm.pieces import Splitter

# Piece counts that a worker keeps from one batch to the next (about 100 bytes each).
KEPT_PIECES = 200_000
ENCODED_AT_ONCE = 2_000


class PieceCounter:
    """Tokens per distinct piece."""

    def __init__(self, tokenizer_json: str):
        self.splitter = Splitter(tokenizer_json)
        self.known: dict[str, int] = {}

    def learn(self, distinct: set[str]) -> None:
        """Count the tokens of pieces not met before."""
        if len(self.known) > KEPT_PIECES:
            self.known = {}
        new = list(distinct - self.known.keys())
        for start in range(0, len(new), ENCODED_AT_ONCE):  # an encoding is far larger than its count
            part = new[start:start + ENCODED_AT_ONCE]
            encoded = self.splitter.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            self.known.update(zip(part, map(len, encoded)))

    def totals(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text."""
        frequencies = [Counter(self.splitter.pieces(text)) for text in texts]
        self.learn(set().union(*frequencies))
        known = self.known
        return [sum(known[piece] * times for piece, times in table.items()) for table in frequencies]


def token_count(text: Column, tokenizer_json: str, rows: int = 500) -> Column:
    """Tokens of a whole text under a tokenizer file, without added begin or end tokens.

    Null and empty texts have 0.  Special strings inside a text count as the
    single token that the tokenizer's library makes of them.
    """

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = PieceCounter(tokenizer_json)
        for batch in batches:
            totals: list[int] = []
            for start in range(0, len(batch), rows):
                totals += counter.totals(list(batch.iloc[start:start + rows]))
            yield pd.Series(totals, dtype="int64")

    return counted(text)


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for every row of ``docs``."""
    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        token_count(F.col("text"), tokenizer_json).alias("n_tokens"))
    return sized.withColumn("over_limit", F.col("n_tokens") > limit)
