"""Cross-entropy difference between a target and a background language model.

Both models are bigram models with absolute discounting over the tokens of one
public vocabulary, counted in the same way: the target from chosen documents,
the background from all.  A document's score is the mean over its tokens of the
target model's loss minus the background model's; low scores mark documents that
read like the target.

Bigram counts grow with the corpus and are never gathered in one place.
Documents are dealt into parcels; each parcel lists its distinct bigrams, a join
with the corpus totals returns their counts, and the parcel's documents are
scored from these.  Only counts per token, as many as the vocabulary holds, go to
every task.

Defined results: the score is 0 without a target document.  A null text counts
as empty; every text ends with the end token, whose loss an empty one scores.
Rows that repeat an id are scored one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .groups import saved
from .packing import SPLIT, read_ranks

#: Characters of text in a parcel.
PARCEL = 24_000_000
DISCOUNT = 0.75
END = 50256
WIDTH = 1 << 16


def bigrams(ids: np.ndarray) -> np.ndarray:
    """Each token with the one before it.  Texts end with the end token, so the one
    before a text's first token is an end token too, and many texts in a row give
    the same bigrams as each by itself."""
    before = np.empty(len(ids), np.uint32)
    before[:1], before[1:] = END, ids[:-1]
    return before * np.uint32(WIDTH) + ids


def loss(counts: np.ndarray, keys: np.ndarray, unigrams: np.ndarray, histories: np.ndarray,
         kinds: np.ndarray) -> np.ndarray:
    """Negative log probability of each bigram: discounted counts, and what the
    discount frees shared out by the tokens' own frequency (plus one)."""
    before, token = keys // WIDTH, keys % WIDTH
    own = (unigrams[token] + 1) / (unigrams.sum() + len(unigrams))
    seen = np.maximum(histories[before], 1)
    freed = np.where(histories[before] > 0, DISCOUNT * kinds[before] / seen, 1.0)
    return -np.log(np.maximum(counts - DISCOUNT, 0) / seen + freed * own)


def lm_scores(docs: DataFrame, target: DataFrame, ranks_path: str, key: str = "doc_id",
              text: str = "text") -> DataFrame:
    """Each document's key, ``n_tokens`` and ``score``; ``target`` holds the keys of
    the target documents."""
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))
    parcels = max(1, round((docs.agg(F.sum(F.length(text))).first()[0] or 0) / PARCEL))

    def parcel(spread):
        return F.pmod(F.xxhash64(F.col(key).cast("long"), spread), F.lit(parcels)).cast("int").alias("parcel")

    chosen = target.select(F.col(key).cast("long").alias("id"), parcel(F.lit(None).cast("int")))

    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import tiktoken

        coder = tiktoken.Encoding("scoring", pat_str=SPLIT, mergeable_ranks=ranks.value, special_tokens={})
        for batch in batches:
            ids = [np.append(coder.encode_to_numpy(t or "", disallowed_special=()), END).astype("<u2").tobytes()
                   for t in batch.pop("text")]
            yield batch.assign(ids=ids)

    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"),
                       parcel(F.when(F.col(key).isNull(), F.length(text))))
    coded = rows.mapInPandas(tokens, "id long, parcel int, ids binary")

    def counted(parcel: pd.DataFrame, chosen: pd.DataFrame) -> pd.DataFrame:
        def count(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
            return np.unique(bigrams(np.frombuffer(b"".join(texts), "<u2")), return_counts=True)

        found, n = count(parcel["ids"])
        wanted, n_wanted = count(parcel.loc[parcel["id"].isin(chosen["id"].dropna()), "ids"])
        n_target = np.zeros(len(found), np.int64)
        n_target[np.searchsorted(found, wanted)] = n_wanted
        return pd.DataFrame({"parcel": [*parcel["parcel"][:1]] * len(found), "key": found.astype(np.int64), "n": n,
                             "n_target": n_target})

    listed = saved(coded.groupBy("parcel").cogroup(chosen.groupBy("parcel")).applyInPandas(
        counted, "parcel int, key long, n long, n_target long"))
    totals = saved(listed.groupBy("key").agg(F.sum("n").alias("all"), F.sum("n_target").alias("target")))

    def per_token(token) -> dict[int, tuple]:
        """Counts of all and target bigrams, and their kinds, by one of their tokens."""
        found = totals.groupBy(token.cast("int").alias("token")).agg(
            F.sum("all"), F.sum("target"), F.count("*"), F.count_if(F.col("target") > 0)).toPandas()
        out = np.zeros((4, END + 1))
        out[:, found["token"]] = found.iloc[:, 1:].to_numpy(float).T
        return out

    last, first = per_token(F.col("key") % WIDTH), per_token(F.floor(F.col("key") / WIDTH))
    if not last[1].any():
        return docs.select(key, F.lit(None).cast("long").alias("n_tokens"), F.lit(0.0).alias("score"))
    tables = spark.sparkContext.broadcast((last, first))

    def scored(parcel: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        last, first = tables.value
        keys = counts["key"].to_numpy()
        extra = (loss(counts["target"].to_numpy(), keys, last[1], first[1], first[3])
                 - loss(counts["all"].to_numpy(), keys, last[0], first[0], first[2]))
        places = pd.Index(keys.astype(np.uint32))
        scores = [extra[places.get_indexer(bigrams(np.frombuffer(ids, "<u2")))].mean() for ids in parcel["ids"]]
        return pd.DataFrame({"id": parcel["id"], "n_tokens": parcel["ids"].map(len) // 2, "score": scores})

    answers = listed.select("parcel", "key").join(totals, "key")
    return coded.groupBy("parcel").cogroup(answers.groupBy("parcel")).applyInPandas(
        scored, "id long, n_tokens long, score double").withColumnRenamed("id", key)
