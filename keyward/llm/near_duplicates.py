"""Near-duplicate documents by weighted minwise hashing with darts.

A text is a weighted set: its runs of five words, each weighted by how often it
occurs. Darts are thrown at a board on which every element owns a region as
large as its weight. Each dart is fixed by hashing the element, so two texts that
share an element share its darts. A dart names one coordinate of the signature
and a time, and the earliest dart wins the coordinate. Two signatures agree in a
coordinate with a probability equal to the weighted Jaccard similarity of the
texts. Darts are thrown in rounds of doubling length until no coordinate is
empty, so a long text throws less than one dart per word instead of one hash per
word and coordinate.

Equal texts are grouped first and count once. Texts that agree in a whole band
of coordinates share a bucket. In a small bucket, each member is first compared
with one text, which settles groups of similar texts; where several classes are
left, all pairs are compared. Every comparison is one of whole texts, since the
signatures of a similar pair can differ by chance.

Texts that large buckets connect form a family. A family is searched from text to
text: each text that was reached is compared with those not reached yet, so a
class of similar texts is left after few comparisons, and no link between two
classes is missed. A family that outgrows a block of text is dealt over many
tasks. First all its texts meet one block; then only the texts outside its main
class meet all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyward.llm.components import components
from keyward.functions.joins import bounded_broadcast
from keyward.functions.storage import stored
from keyward.llm.text import Words, list_array, mix, slices, small_batches, text_bytes, with_text_columns, word_slices

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# With 32 bands of 4, a pair of similarity 0.8 shares no band once in 20 million pairs.
BANDS, BAND_WIDTH = 32, 4
COORDINATES = BANDS * BAND_WIDTH
# Buckets of at most this many texts are compared pair by pair; larger ones form families.
SMALL_BUCKET = 16
# Bytes of text in a block of a family; a task holds two blocks at once.
BLOCK_BYTES = 1 << 20
# Texts are written in files of about this many bytes; a text also has about 1 KiB of signature and buckets.
FILE_BYTES, SIGNATURE_BYTES = 8 << 20, 1 << 10

_ODD = np.uint64(0xD1342543DE82EF95)
_ELEMENT_BITS = 48
_TIME_BITS = 40
_FIRST_ROUND = 1 / 16


def elements(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The weighted shingles of each row as distinct 64-bit elements: row numbers and elements.

    The n-th repetition of a shingle in a text is an element of its own, which
    gives a shingle its count as weight. A text of fewer than five words, but
    not none, has one shingle; a text without words has none.
    """
    lengths = np.diff(words.first)
    width = np.minimum(lengths, SHINGLE_WORDS)
    counts = lengths - width + (lengths > 0)
    row = np.repeat(np.arange(len(lengths)), counts)
    at = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + words.first[row]
    shingle = np.zeros(len(row), np.uint64)
    for step in range(SHINGLE_WORDS):
        inside = step < width[row]
        follower = words.hash[np.minimum(at + step, len(words.hash) - 1)] if len(row) else shingle
        shingle = np.where(inside, mix(shingle * _ODD + follower), shingle)
    packed = (row.astype(np.uint64) << np.uint64(_ELEMENT_BITS)) | (shingle >> np.uint64(64 - _ELEMENT_BITS))
    packed.sort()
    fresh = np.ones(len(packed), bool)
    fresh[1:] = packed[1:] != packed[:-1]
    starts = np.flatnonzero(fresh)
    repeat = np.arange(len(packed)) - starts[np.cumsum(fresh) - 1] if len(packed) else starts
    key = packed & np.uint64((1 << _ELEMENT_BITS) - 1)
    return (packed >> np.uint64(_ELEMENT_BITS)).astype(np.int64), mix(key + repeat.astype(np.uint64) * _ODD)


def dart_signatures(row: np.ndarray, element: np.ndarray, n_rows: int) -> np.ndarray:
    """The winning dart of every coordinate, one line per row; rows without elements stay empty."""
    none = np.uint64(np.iinfo(np.uint64).max)
    best = np.full(n_rows * COORDINATES, none)
    begin, length, turn = 0.0, _FIRST_ROUND, 0
    while len(row):
        seeds = mix(element + _ODD * np.full(1, turn + 1, np.uint64))
        thrown = _poisson(seeds, length)
        owner = np.repeat(row, thrown)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(thrown) - thrown, thrown)
        dart = mix(np.repeat(seeds, thrown) + (number + 1).astype(np.uint64) * _ODD)
        time = (dart >> np.uint64(64 - _TIME_BITS)).astype(np.float64) * length + begin * 2 ** _TIME_BITS
        np.minimum.at(best, owner * COORDINATES + (dart % COORDINATES).astype(np.int64), time.astype(np.uint64))
        waiting = (best.reshape(n_rows, COORDINATES) == none).any(1)[row]
        row, element = row[waiting], element[waiting]
        begin, length, turn = begin + length, length * 2, turn + 1
    return best.reshape(n_rows, COORDINATES)


def _poisson(seeds: np.ndarray, mean: float) -> np.ndarray:
    """A Poisson number for each seed, by inverting the distribution function."""
    top = int(mean + 12 * mean ** 0.5 + 12)
    steps = np.arange(1, top + 1)
    log_mass = np.concatenate([[0.0], np.cumsum(np.log(mean / steps))]) - mean
    levels = np.cumsum(np.exp(log_mass))
    return np.searchsorted(levels, (seeds >> np.uint64(11)).astype(np.float64) / 2 ** 53)


def signatures(column: pa.Array) -> list[pa.Array]:
    """The signature of each text with words, 16 bits a coordinate and a band a number; empty lists for the others."""
    bands, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for row, stop, words in word_slices(column):
        filled = np.diff(words.first) > 0
        signature = mix(dart_signatures(*elements(words), stop - row)[filled]).astype(np.uint16)
        bands.append(signature.view(np.int64).ravel())
        counts.append(filled * BANDS)
    return [list_array(np.concatenate(bands), np.concatenate(counts), pa.int64())]


def _elements_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row numbers and elements of a whole column of texts."""
    owners, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for row, _, words in word_slices(column):
        owner, element = elements(words)
        owners.append(owner + row)
        found.append(element)
    return np.concatenate(owners), np.concatenate(found)


def _similar(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Exact weighted Jaccard similarity of each pair of texts."""
    sets = []
    for column in (left, right):
        owner, element = _elements_of(column)
        sets.append((owner.astype(np.uint64) << np.uint64(48)) | (element >> np.uint64(16)))
    shared = np.intersect1d(*sets, assume_unique=False)
    size = [np.bincount((x >> np.uint64(48)).astype(np.int64), minlength=len(left)) for x in (*sets, shared)]
    return size[2] / np.maximum(size[0] + size[1] - size[2], 1)


def _linked(texts: pa.Table) -> pa.Table:
    """Pairs (a, b) of similar texts that connect all texts of a group which similar pairs connect."""
    node = texts.column("node").to_numpy()
    owner, element = _elements_of(texts.column("text").combine_chunks())
    size = np.bincount(owner, minlength=len(node))
    _, element, holders = np.unique(element, return_inverse=True, return_counts=True)
    shared = holders[element] > 1
    owner, element = owner[shared], element[shared]
    first = np.searchsorted(owner, np.arange(len(node) + 1))
    unreached, held = np.ones(len(node), bool), len(node)
    other_owner, other_element = owner, element
    marked = np.zeros(len(holders), bool)
    pairs = [np.zeros((0, 2), np.int64)]
    for start in range(len(node)):
        reached = [start] if unreached[start] else []
        unreached[start] = False
        while reached:
            at = reached.pop()
            left = np.count_nonzero(unreached)
            if left < 0.8 * held:
                keep = unreached[other_owner]
                other_owner, other_element, held = other_owner[keep], other_element[keep], left
            own = element[first[at]:first[at + 1]]
            marked[own] = True
            common = np.bincount(other_owner[marked[other_element]], minlength=len(node))
            marked[own] = False
            similar = np.flatnonzero(unreached & (common / np.maximum(size + size[at] - common, 1) >= SIMILARITY))
            unreached[similar] = False
            reached.extend(similar.tolist())
            pairs.append(np.column_stack([node[similar], np.full(len(similar), node[at])]))
    a, b = np.concatenate(pairs).T
    return pa.table({"a": np.maximum(a, b), "b": np.minimum(a, b)})


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size = sum(text_bytes(batch.column(name))[1] for name in ("text", "other_text"))
        for row, stop in slices(size):
            part = batch.slice(row, stop - row)
            likeness = _similar(part.column("text"), part.column("other_text"))
            yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b"), pa.array(likeness)],
                                             names=["a", "b", "similarity"])


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """The near-duplicate class of every row: doc_id, digest, class_id.

    Texts whose weighted sets of five-word runs have a similarity of at least
    0.8 are linked, and linked texts form a class, named by the smallest id that
    stands on one of them. ``digest`` is the MD5 of the text. Equal texts are always one class, whatever they
    hold. An id that stands on several texts is in the class of each. A null text or null id
    has a class of its own; a null id names no class.
    """
    with small_batches(docs.sparkSession):
        return _near_duplicate_classes(docs)


def _near_duplicate_classes(docs: DataFrame) -> DataFrame:
    rows = docs.select("doc_id", "text").withColumn("digest", F.md5("text"))
    sized = rows.withColumn("bytes", F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(SIGNATURE_BYTES))
    keyed = stored(with_text_columns(sized, "bands array<bigint>", signatures, keep_text=False), "signatures")
    files = 1 + (keyed.agg(F.sum("bytes")).first()[0] or 0) // FILE_BYTES
    texts = (keyed.where("digest IS NOT NULL AND doc_id IS NOT NULL").groupBy("digest")
             .agg(F.min("doc_id").alias("first_id"), F.any_value("bands").alias("bands"))
             .withColumn("node", F.monotonically_increasing_id()))
    texts = stored(texts, "texts")
    rooted = (texts.select("node", "digest", "first_id").join(_classes(rows, texts, files), "node", "left")
              .select("digest", "first_id", F.coalesce("root", "node").alias("root")))
    names = stored(rooted.groupBy("root").agg(F.min("first_id").alias("class_id")), "names", files)
    classes = stored(rooted.join(names, "root").select("digest", "class_id"), "classes", files)
    return (keyed.select("doc_id", "digest").join(classes, "digest", "left")
            .select("doc_id", "digest", F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id")).alias("class_id")))


def _classes(rows: DataFrame, texts: DataFrame, files: int) -> DataFrame:
    """The classes of similar texts, named by their smallest node: columns node, root.

    ``texts`` has one row per text: node, digest, first_id and bands. ``files`` is
    the number of files that all texts fill.
    """
    members = texts.select("node", F.posexplode("bands").alias("band", "value"))
    members = members.select("node", F.xxhash64("band", "value").alias("bucket"))
    first = members.groupBy("bucket").agg(F.min("node").alias("pivot"), F.count("*").alias("size")).where("size > 1")
    members = stored(members.join(stored(first, "buckets", files).hint("merge"), "bucket"), "members", files)
    small = members.where(F.col("size") <= SMALL_BUCKET)
    pairs = members.where("node != pivot").select(F.col("node").alias("a"), F.col("pivot").alias("b"), "size")
    families = components(pairs.where(F.col("size") > SMALL_BUCKET).select("a", "b"), files).withColumnRenamed("root", "family")
    related = stored(families.union(families.select("family", "family")).distinct(), "related", files)
    relatives = _texts_of(rows, texts, related).withColumn("bytes", F.octet_length("text"))
    relatives = stored(relatives, "relatives", files)
    wide = _wide_families(relatives)
    pairs = _between_families(pairs.where(F.col("size") <= SMALL_BUCKET).select("a", "b").distinct(), families)
    links = _similar_links(rows, texts, pairs, files, most=True).union(_links_to_first_block(relatives, wide))
    roots = components(links, files)
    classed = stored(small.join(roots, "node", "left").select("node", "bucket", F.coalesce("root", "node").alias("root")), "classed", files)
    apart = classed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    apart = classed.join(stored(apart.select("bucket"), "buckets", files), "bucket")
    apart = stored(apart.join(families, "node", "left").withColumn("family", F.coalesce("family", "node")), "apart", files)
    links = _similar_links(rows, texts, _pairs_of_small(apart), files).union(_links_of_others(relatives, wide, roots))
    return components(links.union(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))), files)


def _between_families(pairs: DataFrame, families: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes that aren't in one family."""
    one, other = (families.select(F.col("node").alias(name), F.col("family").alias(f"family_{name}")) for name in "ab")
    return (pairs.join(one, "a", "left").join(other, "b", "left")
            .where(F.coalesce("family_a", "a") != F.coalesce("family_b", "b")).select("a", "b"))


def _pairs_of_small(members: DataFrame) -> DataFrame:
    """All pairs (a, b) of different classes and families that share a bucket."""
    other = members.select("bucket", *(F.col(name).alias(f"other_{name}") for name in ("node", "root", "family")))
    return (members.join(other.hint("merge"), "bucket")
            .where("node < other_node AND root != other_root AND family != other_family")
            .select(F.col("other_node").alias("a"), F.col("node").alias("b")).distinct())


def _wide_families(relatives: DataFrame) -> DataFrame:
    """The families of more than one block of text, and their number of blocks."""
    blocks = F.ceil(F.sum("bytes") / BLOCK_BYTES).alias("blocks")
    return bounded_broadcast(stored(relatives.groupBy("family").agg(blocks).where("blocks > 1"), "wide"))


def _links_to_first_block(relatives: DataFrame, wide: DataFrame) -> DataFrame:
    """Links (a, b) within every block of a family, and between its first block and all others.

    A family of one block is searched in full.
    """
    dealt = relatives.join(wide, "family", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("bigint")))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    groups = F.when(F.col("block") == 0, F.sequence(F.col("block"), F.col("blocks") - 1)).otherwise(F.array("block"))
    return _links_in_groups(dealt.withColumn("group", F.explode(groups)))


def _links_of_others(relatives: DataFrame, wide: DataFrame, roots: DataFrame) -> DataFrame:
    """Links (a, b) between the classes that are left in families of several blocks.

    The texts outside the largest class of a family are dealt to its first
    blocks. Each of these blocks meets every block of the family.
    """
    known = (relatives.join(wide.select("family"), "family").join(roots, "node", "left")
             .withColumn("root", F.coalesce("root", "node")))
    sizes = known.groupBy("family", "root").agg(F.sum("bytes").alias("bytes")).groupBy("family").agg(
        F.max_by("root", F.struct("bytes", "root")).alias("main"),
        F.ceil((F.sum("bytes") - F.max("bytes")) / BLOCK_BYTES).alias("outer"), F.ceil(F.max("bytes") / BLOCK_BYTES).alias("inner"))
    dealt = known.join(bounded_broadcast(stored(sizes.where("outer > 0"), "sizes")), "family")
    outside, place = F.col("root") != F.col("main"), F.xxhash64("node")
    dealt = dealt.withColumn("block", F.when(outside, F.pmod(place, "outer")).otherwise(F.col("outer") + F.pmod(place, "inner")))
    met = F.col("outer") + F.when(outside, F.col("inner")).otherwise(0)
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), met - 1)))
    pair = F.least("block", "other") * (F.col("outer") + F.col("inner")) + F.greatest("block", "other")
    return _links_in_groups(dealt.withColumn("group", pair))


def _links_in_groups(dealt: DataFrame) -> DataFrame:
    groups = dealt.select("family", "group", "node", "text").groupBy("family", "group")
    return stored(groups.applyInArrow(_linked, "a bigint, b bigint"), "similar")


def _texts_of(rows: DataFrame, texts: DataFrame, needed: DataFrame, most: bool = False) -> DataFrame:
    """Add the text to each row of ``needed``, which has one row per node.

    Where few texts are needed (not ``most`` of them), their ids are broadcast if
    they are within the bound.
    """
    keyed = needed.join(texts.select("node", "digest", F.col("first_id").alias("doc_id")), "node")
    keyed = keyed.hint("merge") if most else bounded_broadcast(stored(keyed, "needed"))
    return rows.join(keyed, ["doc_id", "digest"]).dropDuplicates(["node"]).select(*needed.columns, "text")


def _similar_links(rows: DataFrame, texts: DataFrame, pairs: DataFrame, files: int, most: bool = False) -> DataFrame:
    """Those of the pairs (a, b) of nodes whose texts are similar.

    Pairs and texts both grow with the corpus, so the joins are merge joins at any size.
    """
    pairs = stored(pairs, "pairs", files)
    needed = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    found = stored(_texts_of(rows, texts, needed, most), "candidates", files)
    both = (pairs.join(found.withColumnRenamed("node", "a").hint("merge"), "a")
            .join(found.select(F.col("node").alias("b"), F.col("text").alias("other_text")).hint("merge"), "b"))
    compared = both.select("a", "b", "text", "other_text").mapInArrow(_compare, "a bigint, b bigint, similarity double")
    return stored(compared.where(F.col("similarity") >= SIMILARITY).select("a", "b"), "similar", files)


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of every near-duplicate class, the one with the smallest id.

    Rows with a null id or text stay. An id that stands on several texts loses only
    those of classes that it doesn't name.
    """
    extra = near_duplicate_classes(docs).where("doc_id != class_id").select(F.col("doc_id").alias("id"), "digest").distinct()
    return docs.join(extra, (docs["doc_id"] == extra["id"]) & (F.md5(docs["text"]) == extra["digest"]), "left_anti")
