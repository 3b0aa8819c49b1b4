"""Deduplicate boilerplate lines that repeat across documents, such as menus, notices and signatures.

A line's *key* is the line with ASCII whitespace trimmed and A-Z lowercased. Keys are counted by their 128-bit hashes
and stored in shards. Within a shard, a minimal perfect hash maps each key to a slot in three arrays: its fingerprint,
its document count, and the document that retains it. Documents probe these arrays; no line is joined or shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from lotline.llm.batches import add_columns, map_slices, iter_key_runs
from lotline.llm.perfect_hash import PerfectHash
from lotline.operators.lookup import Lookup
from lotline.runtime import materialize, materialize_with_metrics

_RESULT_SCHEMA = "text string, n_lines bigint, n_dropped bigint"
# Null IDs sort first.
_NULL_ID_SENTINEL = -(2**63)


@dataclass(frozen=True)
class LineIndex:
    """A sharded index of a corpus's line keys. Keys unique to one document are omitted and match no fingerprint."""

    shards: Lookup
    n_shards: int
    min_length: int

    @classmethod
    def build(
        cls, docs: DataFrame, min_length: int = 20, keys_per_shard: int = 1 << 15
    ) -> "LineIndex":
        """Index the keys that are at least ``min_length`` code points long."""
        by_key = _distinct_keys(docs, min_length).groupBy("high", "low")
        counts = by_key.agg(
            F.count("*").alias("n_docs"), F.max("holder").alias("keeper")
        ).filter("n_docs > 1")
        counts, metrics = materialize_with_metrics(counts, n_keys=F.count("*"))
        n_shards = metrics["n_keys"] // keys_per_shard + 1
        by_shard = counts.withColumn("shard", F.pmod("high", F.lit(n_shards))).groupBy(
            "shard"
        )
        shards = by_shard.applyInArrow(_build_shard, "shard bigint, arrays binary")
        return cls(Lookup.build(shards, "shard"), n_shards, min_length)


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 3,
    index: LineIndex | None = None,
    probes_per_task: int = 1 << 21,
) -> DataFrame:
    """Drop ``text`` lines whose key occurs in at least ``min_documents`` documents, except in the largest ``doc_id``.

    Adds ``n_lines`` (the count before deduplication) and ``n_dropped``. Lines are split on line feeds. A null or empty
    text counts as one empty line and is returned empty. Each input row, including duplicates, counts as a document and
    produces one output row. Null IDs sort first, and all rows tied for the largest ID keep the line.

    The index is broadcast if its measured size is small enough. Otherwise the line hashes are shuffled to its shards.
    """
    if min_documents < 2:
        raise ValueError("A repeated line is in two documents at least.")
    index = index or LineIndex.build(docs)
    if index.shards.fits_broadcast:
        return _probe_map_side(docs, index, min_documents)
    return _probe_by_shard(docs, index, min_documents, probes_per_task)


def _probe_map_side(docs: DataFrame, index: LineIndex, min_documents: int) -> DataFrame:
    broadcast_shards = docs.sparkSession.sparkContext.broadcast(
        dict(index.shards.table.collect())
    )
    n_shards = index.n_shards
    min_length = index.min_length
    shard_cache = {}

    def deduplicate_batch(texts: pa.Array, doc_ids: pa.Array) -> list:
        lines = _Lines(texts, min_length)
        line_doc_ids = (
            doc_ids.cast(pa.int64()).fill_null(_NULL_ID_SENTINEL).to_numpy()[lines.rows]
        )
        shard_ids = lines.keys[:, 0] % n_shards
        by_shard = np.argsort(shard_ids)
        drop_mask = np.zeros(len(line_doc_ids), bool)
        for start, end in iter_key_runs(shard_ids[by_shard]):
            probes = by_shard[start:end]
            shard_id = shard_ids[by_shard[start]]
            if shard_id in broadcast_shards.value:
                if shard_id not in shard_cache:
                    shard_cache[shard_id] = _Shard.from_bytes(
                        broadcast_shards.value[shard_id]
                    )
                drop_mask[probes] = shard_cache[shard_id].dooms(
                    lines.keys[probes], line_doc_ids[probes], min_documents
                )
        return lines.without(drop_mask)

    return add_columns(docs, deduplicate_batch, ["text", "doc_id"], _RESULT_SCHEMA)


def _probe_by_shard(
    docs: DataFrame, index: LineIndex, min_documents: int, probes_per_task: int
) -> DataFrame:
    """Cogroup probes with their shard. Shards skewed by very common lines are salted and replicated across tasks."""
    min_length = index.min_length
    probes = _distinct_keys(docs, min_length).withColumn(
        "shard", F.pmod("high", F.lit(index.n_shards))
    )
    probes = materialize(probes.distinct())
    n_salts = Lookup.build(
        probes.groupBy("shard").agg(
            F.ceil(F.count("*") / probes_per_task).alias("ways")
        ),
        "shard",
    )
    salted = n_salts.join(probes).withColumn(
        "way", F.pmod(F.xxhash64("holder", "low"), F.col("ways"))
    )
    replicas = n_salts.join(index.shards.table, "inner").withColumn(
        "way", F.expr("explode(sequence(0, ways - 1))")
    )

    def probe_shard(probe_table: pa.Table, shard_table: pa.Table) -> pa.Table:
        drop_mask = np.zeros(len(probe_table), bool)
        if len(shard_table):
            shard = _Shard.from_bytes(shard_table["arrays"][0].as_py())
            drop_mask = shard.dooms(
                _keys_to_numpy(probe_table),
                probe_table["holder"].to_numpy(),
                min_documents,
            )
        return probe_table.select(["holder", "low"]).filter(drop_mask)

    def deduplicate_batch(texts: pa.Array, keys_to_drop: pa.ListArray) -> list:
        lines = _Lines(texts, min_length)
        drop_sets = [set(keys or ()) for keys in keys_to_drop.to_pylist()]
        mask = [
            low in drop_sets[row]
            for row, low in zip(
                lines.rows.tolist(), lines.keys[:, 1].tolist(), strict=True
            )
        ]
        return lines.without(np.array(mask, bool))

    grouped = salted.groupBy("shard", "way").cogroup(
        replicas.select("shard", "way", "arrays").groupBy("shard", "way")
    )
    duplicates = grouped.applyInArrow(probe_shard, "holder bigint, low bigint")
    # Reuse the output count column names for the join. They are overwritten anyway, so no input column can collide.
    by_doc = duplicates.groupBy(F.col("holder").alias("n_lines")).agg(
        F.collect_list("low").alias("n_dropped")
    )
    joined = docs.drop("n_lines", "n_dropped").join(
        by_doc, _doc_id_or_sentinel() == F.col("n_lines"), "left"
    )
    return add_columns(joined, deduplicate_batch, ["text", "n_dropped"], _RESULT_SCHEMA)


def _doc_id_or_sentinel() -> Column:
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NULL_ID_SENTINEL))


def _distinct_keys(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the high and low hash halves of each key that meets ``min_length``, deduplicated per input row."""

    def hash_lines(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        lines = _Lines(batch["text"], min_length)
        rows, high, low = np.unique(np.column_stack([lines.rows, lines.keys]), axis=0).T
        yield pa.record_batch(
            {"holder": batch["holder"].take(rows), "high": high, "low": low}
        )

    texts = docs.select(_doc_id_or_sentinel().alias("holder"), "text")
    return map_slices(texts, hash_lines, "holder long, high long, low long", by="text")


def _keys_to_numpy(table: pa.Table) -> np.ndarray:
    return np.column_stack([table["high"].to_numpy(), table["low"].to_numpy()])


def _build_shard(counts: pa.Table) -> pa.Table:
    keys = _keys_to_numpy(counts).view(np.uint64)
    perfect_hash = PerfectHash.build(keys)
    by_slot = counts.take(np.argsort(perfect_hash.slots(keys)))
    fingerprints, n_docs, canonical_doc_ids = (
        by_slot[name].to_numpy() for name in ("low", "n_docs", "keeper")
    )
    shard = _Shard(
        perfect_hash,
        fingerprints,
        n_docs.astype(np.min_scalar_type(n_docs.max())),
        canonical_doc_ids,
    )
    return pa.table({"shard": counts["shard"][:1], "arrays": [shard.to_bytes()]})


@dataclass(frozen=True)
class _Shard:
    perfect_hash: PerfectHash
    fingerprints: np.ndarray
    n_docs: np.ndarray
    keepers: np.ndarray

    def to_bytes(self) -> bytes:
        sizes = self.perfect_hash.level_sizes
        bits = self.perfect_hash.bits
        np.savez(
            stream := BytesIO(),
            sizes,
            bits,
            self.fingerprints,
            self.n_docs,
            self.keepers,
        )
        return stream.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "_Shard":
        sizes, bits, *arrays = np.load(BytesIO(data)).values()
        return cls(PerfectHash(sizes, bits), *arrays)

    def dooms(
        self, keys: np.ndarray, doc_ids: np.ndarray, min_documents: int
    ) -> np.ndarray:
        """Return a mask of the (key, document) pairs whose lines should be dropped."""
        slots = self.perfect_hash.slots(keys.view(np.uint64))
        is_common = (self.fingerprints[slots] == keys[:, 1]) & (
            self.n_docs[slots] >= min_documents
        )
        return is_common & (self.keepers[slots] != doc_ids)


class _Lines:
    """Texts split into lines. For each key meeting ``min_length``, ``rows`` has its row index and ``keys`` its hash."""

    def __init__(self, texts: pa.Array, min_length: int):
        self._by_text = [
            (text or b"").split(b"\n")
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        positions, digests = [], []
        for row, lines in enumerate(self._by_text):
            for line_idx, line in enumerate(lines):
                key = line.strip()
                if (
                    len(key) >= 4 * min_length
                    or len(key.decode(errors="replace")) >= min_length
                ):
                    positions.append((row, line_idx))
                    digests.append(xxh3_128_digest(key.lower()))
        self._places = np.array(positions, np.int64).reshape(-1, 2)
        self.rows = self._places[:, 0]
        self.keys = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)

    def without(self, drop_mask: np.ndarray) -> list:
        """Return the texts with the masked lines removed, along with their original and dropped line counts."""
        doc_lines = [list(lines) for lines in self._by_text]
        for row, line_idx in self._places[drop_mask].tolist():
            doc_lines[row][line_idx] = None
        texts = pa.array(
            [
                b"\n".join(line for line in lines if line is not None)
                for lines in doc_lines
            ],
            pa.binary(),
        )
        n_lines = np.array(list(map(len, doc_lines)), np.int64)
        return [
            texts.view(pa.string()),
            n_lines,
            np.bincount(self.rows[drop_mask], minlength=len(doc_lines)),
        ]
