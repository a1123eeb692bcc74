"""Drop lines that recur across documents, and keep the counts as documents come and go.

A line's key is the line without white space at its ends and with A-Z in lower case.  A
``LineIndex`` keeps, in a shared folder,

* an exact table of how many documents hold each key, merged batch by batch.  Adding
  documents adds to it, and deleting them takes the same amounts away, which leaves it as
  if they had never been there;
* cuckoo filters over the keys found in enough documents, one for each shard of the
  keys.  Unlike most filters they can also forget a key, when deletions make it rare.

To clean documents, their keys are first put to the filters.  The few that pass are
looked up in the exact table, so a false hit of a filter drops nothing.  Only then do
lines meet documents.  Keys are merged within each task before they are shuffled, so a
line that a third of all documents hold is no heavier there than any other.

Defined results: a null text is one empty line, like an empty text.  Each row counts as
one document, whatever its id.  Keys shorter than ``least_chars`` are never dropped.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.sinks import MergedTable
from .groups import saved

SPACE = b" \t\n\v\f\r"
#: Fingerprints in a bucket, and buckets in a filter's first table.
SLOTS, BUCKETS = 4, 128
#: Moves tried before a table counts as full.
KICKS = 200


def text_keys(text: str | None, least_chars: int) -> tuple[list[bytes], list[bytes]]:
    """The lines of a text, and for each a digest of its key, empty if the key is too short."""
    lines = (text or "").encode().split(b"\n")
    keys = [line.strip(SPACE).lower() for line in lines]
    return lines, [blake2b(k, digest_size=16).digest() if len(k) >= least_chars and
                   (len(k) >= 4 * least_chars or len(k.decode()) >= least_chars) else b"" for k in keys]


class CuckooFilter:
    """Sixteen-bit fingerprints of keys, each in one of two buckets.

    When a table is full, the next one, twice as large, takes further keys."""

    def __init__(self, stored: bytes = b""):
        self.tables, start, size = [], 0, BUCKETS
        values = np.frombuffer(stored, np.uint16)
        while start < len(values):
            self.tables.append(values[start:start + size * SLOTS].reshape(size, SLOTS).copy())
            start, size = start + size * SLOTS, size * 2

    def stored(self) -> bytes:
        return b"".join(t.tobytes() for t in self.tables)

    @staticmethod
    def places(digests: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint and both buckets of each key."""
        halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        prints, one = halves[:, 0].astype(np.uint16) | np.uint16(1), halves[:, 1] & (size - 1)
        return prints, one, one ^ CuckooFilter.offset(prints, size)

    @staticmethod
    def offset(prints, size: int):
        """Distance between the two buckets of a fingerprint, from either side."""
        return (np.asarray(prints).astype(np.int64) * 0x5BD1E995 >> 7) & (size - 1)

    def holds(self, keys: list[bytes]) -> np.ndarray:
        found = np.zeros(len(keys), bool)
        for table in self.tables:
            prints, one, other = self.places(keys, len(table))
            found |= (table[one] == prints[:, None]).any(1) | (table[other] == prints[:, None]).any(1)
        return found

    def add(self, keys: list[bytes]) -> None:
        for key in keys:
            if not self.tables:
                self.tables.append(np.zeros((BUCKETS, SLOTS), np.uint16))
            left = self.put(self.tables[-1], *[int(x[0]) for x in self.places([key], len(self.tables[-1]))])
            if not left:
                self.tables.append(np.zeros((2 * len(self.tables[-1]), SLOTS), np.uint16))
                self.put(self.tables[-1], *[int(x[0]) for x in self.places([key], len(self.tables[-1]))])

    def put(self, table: np.ndarray, mark: int, one: int, other: int) -> bool:
        """Place a fingerprint, moving others to their second bucket; False, and nothing moved, if full."""
        moved, bucket = [], one if (table[one] == 0).any() else other
        for step in range(KICKS):
            free = np.flatnonzero(table[bucket] == 0)
            if len(free):
                table[bucket, free[0]] = mark
                return True
            slot = (mark + step) % SLOTS
            moved.append((bucket, slot, int(table[bucket, slot])))
            table[bucket, slot], mark = mark, int(table[bucket, slot])
            bucket ^= int(self.offset(mark, len(table)))
        for bucket, slot, mark in reversed(moved):
            table[bucket, slot] = mark
        return False

    def remove(self, keys: list[bytes]) -> None:
        """Forget keys that were added before."""
        for key in keys:
            for table in reversed(self.tables):
                mark, *buckets = [int(x[0]) for x in self.places([key], len(table))]
                hits = [(b, s) for b in buckets for s in np.flatnonzero(table[b] == mark)]
                if hits:
                    table[hits[0]] = 0
                    break


def newest_filters(rows: DataFrame) -> DataFrame:
    """The filter of each shard after its last change."""
    newest = rows.groupBy("shard").agg(F.max(F.struct("version", "filter")).alias("newest"))
    return newest.select("shard", "newest.*")


class LineIndex:
    """Document counts of lines, and filters over the lines to drop, in a shared folder.

    ``shards`` should give each filter up to about a million keys."""

    def __init__(self, spark: SparkSession, path: str, text: str = "text", least_documents: int = 10,
                 least_chars: int = 1, shards: int = 64):
        self.text, self.least_documents, self.least_chars, self.shards = text, least_documents, least_chars, shards
        self.counts = MergedTable(spark, f"{path}/counts", "key binary, documents long", lambda rows: rows.groupBy(
            "key").agg(F.sum("documents").alias("documents")).where("documents <> 0"))
        self.filters = MergedTable(spark, f"{path}/filters", "shard int, version long, filter binary", newest_filters)

    def add(self, docs: DataFrame, batch_id: str) -> None:
        """Count the lines of new documents.  A batch id counts once; a stopped call can be repeated."""
        self._change(docs, f"add {batch_id}", 1)

    def delete(self, docs: DataFrame, batch_id: str) -> None:
        """Take the lines of documents that were added before away again."""
        self._change(docs, f"delete {batch_id}", -1)

    def _shard(self) -> Column:
        return F.pmod(F.xxhash64("key"), F.lit(self.shards)).cast("int").alias("shard")

    def _keys(self, docs: DataFrame) -> DataFrame:
        """Keys, and in how many documents of a task's batch each is found."""
        least_chars = self.least_chars

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                held = Counter()
                for text in batch.iloc[:, 0]:
                    held.update(set(text_keys(text, least_chars)[1]))
                held.pop(b"", None)
                yield pd.DataFrame({"key": list(held), "documents": list(held.values())})

        return docs.select(self.text).mapInPandas(count, "key binary, documents long")

    def _change(self, docs: DataFrame, batch_id: str, sign: int) -> None:
        """Change the counts, then the filters of the keys that became frequent or rare."""
        if self.filters.has(batch_id):
            return
        change = saved(self._keys(docs).groupBy("key").agg((sign * F.sum("documents")).alias("change")))
        self.counts.merge(change.select("key", F.col("change").alias("documents")), batch_id)
        now = F.coalesce("documents", F.lit(0))
        joins, was = now >= self.least_documents, now - F.col("change") >= self.least_documents
        crossed = change.join(self.counts.read(), "key", "left").where(joins != was) \
            .select(self._shard(), "key", joins.alias("joins"))

        def update(rows: pd.DataFrame) -> pd.DataFrame:
            old, new = rows[rows["key"].isna()], rows[rows["key"].notna()]
            held = CuckooFilter(old["filter"].iloc[0] if len(old) else b"")
            joins = new["joins"].astype(bool)
            held.remove(sorted(new["key"][~joins]))
            held.add(sorted(new["key"][joins]))
            version = int(old["version"].iloc[0]) + 1 if len(old) else 1
            return pd.DataFrame({"shard": [rows["shard"].iloc[0]], "version": [version], "filter": [held.stored()]})

        touched = self.filters.read().join(crossed.select("shard").distinct(), "shard", "left_semi")
        self.filters.merge(crossed.unionByName(touched, allowMissingColumns=True).groupBy("shard").applyInPandas(
            update, "shard int, version long, filter binary"), batch_id)

    def frequent_keys(self, docs: DataFrame) -> DataFrame:
        """Keys of lines in ``docs`` that enough indexed documents hold."""
        asked = self._keys(docs).select(self._shard(), "key")
        both = asked.unionByName(self.filters.read().select("shard", "filter"), allowMissingColumns=True)

        def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            shard, held = None, CuckooFilter()
            for batch in batches:
                for number, rows in batch.groupby("shard"):
                    stored, keys = rows["filter"].dropna(), rows["key"].dropna()
                    if number != shard:
                        shard, held = number, CuckooFilter(stored.iloc[0] if len(stored) else b"")
                    if len(keys):
                        yield pd.DataFrame({"key": keys[held.holds(list(keys))]})

        # the filter of a shard comes before its keys
        passed = both.repartition("shard").sortWithinPartitions("shard", F.col("filter").isNull()) \
            .mapInPandas(probe, "key binary").distinct()
        return passed.join(self.counts.read().where(F.col("documents") >= self.least_documents), "key", "left_semi")

    def cleaned(self, docs: DataFrame) -> DataFrame:
        """``docs`` with a struct ``lines``: ``kept``, the text without its frequent lines,
        ``n_lines`` before dropping, and ``n_dropped``.  A column of that name is replaced."""
        least_chars, text = self.least_chars, self.text

        def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = [(mark, key) for mark, t in zip(batch["_text"], batch[text])
                         for key in set(text_keys(t, least_chars)[1]) if key]
                yield pd.DataFrame(found, columns=["_text", "key"])

        @F.pandas_udf("kept string, n_lines long, n_dropped long")
        def without(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
            rows = []
            for t, found in zip(texts, dropped):
                lines, digests = text_keys(t, least_chars)
                found = set(found) if found is not None else ()
                kept = [line for line, digest in zip(lines, digests) if digest not in found]
                rows.append((b"\n".join(kept).decode(), len(lines), len(lines) - len(kept)))
            return pd.DataFrame(rows, columns=["kept", "n_lines", "n_dropped"])

        # found by text, so that neither missing nor repeated ids matter
        marked = docs.withColumn("_text", F.xxhash64(text))
        held = marked.select("_text", text).mapInPandas(keys, "_text long, key binary")
        dropped = held.join(self.frequent_keys(docs), "key").groupBy("_text").agg(F.collect_set("key").alias("_keys"))
        return marked.join(dropped, "_text", "left").withColumn("lines", without(text, "_keys")) \
            .select(*[c for c in docs.columns if c != "lines"], "lines")
