"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees.

Every text becomes a 64-bit fingerprint. Two fingerprints that differ in at
most ``max_bits`` bits agree on at least two of ``max_bits + 2`` blocks of
bits, so every pair of blocks names a shard that holds all candidates for it.
Each shard gets a BK-tree, whose children are keyed by their Hamming distance
to the parent; a search follows only edges within the radius. A shard above
``max_shard`` fingerprints is cut into blocks, and every two of its blocks get
a tree together, so that no task holds more than two blocks.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..workspace import ensure_checkpoint_dir


def fingerprint(text: str | None, shingle_words: int, seed: int) -> int:
    """SimHash of a text's word shingles: a bit is 1 if over half the shingle hashes have it set.

    A-Z are lower-cased and words end at ASCII white space. A text of fewer
    words is one shingle; one without words, or null, gives 0.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    spans = [words[i:] for i in range(min(shingle_words, len(words)))]
    hashes = np.array([xxhash.xxh64_intdigest(s, seed) for s in map(b" ".join, zip(*spans))], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    most = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(most, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 4, seed: int = 42) -> DataFrame:
    """``id, fingerprint`` (the 64 bits as a signed long) for every row."""

    def hashed(batches):
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words, seed) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(prints, pa.int64())], names=["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(hashed, "id long, fingerprint long")


def tree_links(prints: list[int], max_bits: int) -> list[tuple[int, int]]:
    """Positions of linked fingerprints: a spanning forest of all pairs within ``max_bits``.

    A subtree whose members all belong to the searched fingerprint's component
    has no new link to give and is passed over, which keeps a large group of
    near copies from costing a comparison for each pair.
    """
    root = list(range(len(prints)))
    children: list[dict[int, int]] = [{} for _ in prints]
    mixed = [False] * len(prints)  # whether a subtree has members of several components
    links = []

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for new in range(1, len(prints)):
        value, stack = prints[new], [0]
        while stack:
            node = stack.pop()
            if not mixed[node] and find(node) == find(new):
                continue
            distance = ((prints[node] ^ value) & 0xFFFFFFFFFFFFFFFF).bit_count()
            if distance <= max_bits and find(node) != find(new):
                root[find(new)] = find(node)
                links.append((node, new))
                if not mixed[node]:
                    continue
            stack += [child for edge, child in children[node].items() if abs(edge - distance) <= max_bits]
        node = 0
        while True:
            mixed[node] = mixed[node] or find(node) != find(new)
            distance = ((prints[node] ^ value) & 0xFFFFFFFFFFFFFFFF).bit_count()
            if distance not in children[node]:
                children[node][distance] = new
                break
            node = children[node][distance]
    return links


def shard_masks(max_bits: int) -> list[int]:
    """Signed 64-bit masks of every two of ``max_bits + 2`` blocks of bits."""
    edges = np.linspace(0, 64, max_bits + 3).astype(int)
    blocks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(spark: SparkSession, prints: DataFrame, max_bits: int = 4, max_shard: int = 8192) -> DataFrame:
    """``a, b``: ids whose links connect all fingerprints within ``max_bits`` of each other.

    prints: ``id, fingerprint``, no fingerprint twice.
    """
    masks = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                      for i, m in enumerate(shard_masks(max_bits))])
    keyed = prints.select("id", "fingerprint", F.explode(masks).alias("shard")).select("id", "fingerprint", "shard.*")
    large = (keyed.groupBy("mask", "bits").agg(F.count(F.lit(1)).alias("size"))
             .where(F.col("size") > max_shard).checkpoint())
    cut = F.coalesce(F.ceil(F.col("size") / max_shard), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("cut")).cast("int")
    pairs = (keyed.join(large, ["mask", "bits"], "left").withColumn("cut", cut).withColumn("own", own)
             .withColumn("other", F.explode(F.expr("sequence(0, cut - 1)")))
             .groupBy("mask", "bits", F.least("own", "other").alias("lo"), F.greatest("own", "other").alias("hi"))
             .agg(F.collect_list(F.struct("id", "fingerprint")).alias("members"))
             .where(F.size("members") > 1).select("members"))

    def linked(batches):
        for batch in batches:
            a, b = [], []
            for members in batch.column(0).to_pylist():
                found = tree_links([m["fingerprint"] for m in members], max_bits)
                a += [members[i]["id"] for i, _ in found]
                b += [members[j]["id"] for _, j in found]
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return pairs.mapInArrow(linked, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                          max_bits: int = 4, seed: int = 42, max_shard: int = 8192) -> DataFrame:
    """``id, fingerprint, component_id`` for every row of ``docs``.

    component_id is the smallest id that can be reached over links of at most
    ``max_bits`` differing bits, the row's own included. Texts that are equal
    share a fingerprint and therefore a component; so do all texts without
    words. Rows without an id are fingerprinted and get the component of their
    fingerprint, null if no row with an id shares it. Repeated ids are kept.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    rows = fingerprints(docs, id_col, text_col, shingle_words, seed).checkpoint()
    firsts = rows.where(F.col("id").isNotNull()).groupBy("fingerprint").agg(F.min("id").alias("id")).checkpoint()
    groups = connected_components(spark, fingerprint_links(spark, firsts, max_bits, max_shard))
    labels = (firsts.join(groups.withColumnRenamed("node", "id"), "id", "left")
              .select("fingerprint", F.coalesce("component", "id").alias("component_id")).checkpoint())
    return rows.join(labels, "fingerprint", "left").select("id", "fingerprint", "component_id")
