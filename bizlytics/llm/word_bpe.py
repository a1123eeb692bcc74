"""Byte-pair encoding through a table of distinct words.

White space separates the vocabulary's words, so a text's ids are those of its
words in a row.  Texts are split into words; every distinct word is encoded once
and kept with its ids and their pieces, and the text's results are read back by
position.  Decoding looks each id up in the table of pieces.

Each task holds a table of its own words, at most ``TABLE`` of them at a time:
joining ids to every word of a corpus would shuffle many times its size.

Defined results: a null text counts as empty and gives no ids.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Distinct words held by a task before it starts a new table.
TABLE = 700_000
#: Texts whose new words are encoded together.
TEXTS = 500


def words_of(text: str | None) -> list[str]:
    """Parts between plain white space; none inside a part can change its ids."""
    return (text or "").replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")


class WordTable:
    """Ids and pieces of every word, each joined by spaces."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        self.coder = Tokenizer.from_str(tokenizer)
        self.pieces = [self.coder.id_to_token(i) for i in range(self.coder.get_vocab_size())]
        self.names = [str(i) for i in range(len(self.pieces))]
        self.ids: dict[str, str] = {}
        self.text: dict[str, str] = {}

    def add(self, texts: list[list[str]]) -> None:
        if len(self.ids) > TABLE:
            self.ids.clear()
            self.text.clear()
        new = list(set(chain.from_iterable(texts)) - self.ids.keys())
        for word, found in zip(new, self.coder.encode_batch_fast(new, add_special_tokens=False)):
            ids = found.ids
            self.ids[word] = " ".join([self.names[i] for i in ids])
            self.text[word] = " ".join([self.pieces[i] for i in ids])


def encoded(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text",
            digests: bool = False) -> DataFrame:
    """Each document's key, ``n_tokens``, ``ids`` (decimal, joined by spaces) and
    ``decoded`` text; with ``digests``, the SHA-256 of both instead of themselves."""
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())

    def result(value: str) -> str:
        return hashlib.sha256(value.encode()).hexdigest() if digests else value

    def joined(values: dict[str, str], texts: list[list[str]]) -> list[str]:
        # words of nothing but white space have no ids
        return [" ".join(filter(None, map(values.__getitem__, words))) for words in texts]

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        table = WordTable(tokenizer.value)
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                part = batch.iloc[at:at + TEXTS]
                texts = [words_of(t) for t in part["text"]]
                table.add(texts)
                ids = joined(table.ids, texts)
                yield pd.DataFrame({
                    "key": part["key"], "n_tokens": [i.count(" ") + 1 if i else 0 for i in ids],
                    "ids": list(map(result, ids)), "decoded": list(map(result, joined(table.text, texts)))})

    return docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInPandas(
        encode, "key long, n_tokens long, ids string, decoded string").withColumnRenamed("key", key)
