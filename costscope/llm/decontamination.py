"""Find benchmark passages in documents.

Every benchmark item becomes windows of ten words. A document can only contain
a window if it contains the window's rarest word, so windows and documents are
joined on that word alone (a prefix filter for full containment, with word
rarity counted over the whole corpus). The word's place in the window gives the
only position at which the window could lie; it must fit into the document there
and is then compared word by word.

The benchmark stays in Spark, whatever its size. Only bit filters of a fixed
size pass through the driver. They tell a document's words that can matter from
nearly all others before anything is shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from costscope.llm.components import stored

WINDOW = 10
FILTER_BITS = 1 << 23   # 1 MB
BUCKET_BITS = 1 << 15   # bits in one of Spark's bitmaps

# lower-cases A to Z; every other ASCII character but digits and a to z becomes a space
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                    for c in range(256))

def words_of(text: bytes | None) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, with A to Z lower-cased."""
    return (text or b"").translate(_WORD_BYTES).split()


def windows_of(words: list[bytes]) -> set[tuple[bytes, ...]]:
    """All windows of ten words; a shorter item is one window, an empty one has none."""
    return {tuple(words[i:i + WINDOW]) for i in range(max(len(words) - WINDOW + 1, 1))} if words else set()


def _filter_of(words: DataFrame) -> bytes:
    """A bit filter that every value of ``word`` passes."""
    bit = F.pmod(F.xxhash64("word"), F.lit(FILTER_BITS)) + 1   # Spark's bitmaps count from 1
    bits = bytearray(FILTER_BITS // 8)
    size = BUCKET_BITS // 8
    for row in words.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect():
        bits[(row.bucket - 1) * size:row.bucket * size] = row.bits
    return bytes(bits)


class _Passing:
    """The words seen so far that pass a filter; each is hashed once."""

    def __init__(self, bits: bytes) -> None:
        self.bits, self.seen, self.words = bits, set(), set()

    def of(self, words: list[bytes]) -> set[bytes]:
        new = set(words) - self.seen
        self.seen |= new
        for word in new:
            bit = xxh64_intdigest(word, 42) % FILTER_BITS   # the hash and seed of Spark's xxhash64
            if self.bits[bit >> 3] >> (bit & 7) & 1:
                self.words.add(word)
        return self.words


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of benchmark items."""
    for batch in batches:
        for item, text in zip(batch.column("item_id"), batch.column("text")):
            windows = [list(window) for window in windows_of(words_of(text.as_py()))]
            yield pa.RecordBatch.from_pydict({"item_id": pa.array([item.as_py()] * len(windows), pa.string()),
                                              "window": pa.array(windows, pa.list_(pa.binary()))})


def _rarity(texts: DataFrame, vocabulary: bytes) -> DataFrame:
    """(word, n): how often each word that passes the filter occurs in all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, passing = Counter(), _Passing(vocabulary)
            for text in batch.column(0):
                words = words_of(text.as_py())
                seen.update(filter(passing.of(words).__contains__, words))
            yield pa.RecordBatch.from_pydict({"word": pa.array(list(seen), pa.binary()), "n": pa.array(list(seen.values()), pa.int64())})

    return texts.select("text").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _candidates(texts: DataFrame, prefixes: bytes) -> DataFrame:
    """Every document with its number of words, and those of its words that pass
    the filter: each with its place and the words that a window around it could cover."""
    near = pa.list_(pa.struct([("word", pa.binary()), ("place", pa.int64()), ("first", pa.int64()), ("around", pa.list_(pa.binary()))]))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found, passing = [], [], _Passing(prefixes)
            for text in batch.column("text"):
                words = words_of(text.as_py())
                wanted = passing.of(words)
                counts.append(len(words))
                found.append([{"word": word, "place": i, "first": max(i - WINDOW + 1, 0), "around": words[max(i - WINDOW + 1, 0):i + WINDOW]}
                              for i, word in enumerate(words) if word in wanted])
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_words": pa.array(counts, pa.int64()), "found": pa.array(found, near)})

    return texts.mapInArrow(pick, "doc_id bigint, n_words bigint, found array<struct<word binary, place bigint, first bigint, around array<binary>>>")


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, n_words, hits, items) for every document: the positions of its
    words that lie in an occurrence of a benchmark window, and the ids of the
    items with such windows, sorted as strings.

    Null and empty texts have no words and are never hit. An item without an id
    marks words but is not listed; repeated items count once. All rows are
    returned, whatever their doc_id. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text"))
    windows = stored(items.mapInArrow(_cut, "item_id string, window array<binary>").distinct(), "benchmark_windows")

    words = windows.select("window").distinct().select("window", F.posexplode("window").alias("offset", "word"))
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "offset")).alias("rarest")
    prefixes = stored(words.join(_rarity(texts, _filter_of(words)), "word", "left").groupBy("window").agg(rarest)
                      .select("window", "rarest.word", "rarest.offset"), "window_prefixes")

    # written once, so that the row numbers hold
    marked = stored(_candidates(texts, _filter_of(prefixes)).withColumn("row", F.monotonically_increasing_id()), "candidates")
    start, size = F.col("place") - F.col("offset"), F.size("window")
    at = start - F.col("first")
    fits = (at >= 0) & (at + size <= F.size("around"))
    same = F.when(fits, F.slice("around", (at + 1).cast("int"), size) == F.col("window"))
    found = stored(marked.select("row", F.inline("found")).join(prefixes, "word").where(same)
                   .select("row", "window", start.alias("start")), "benchmark_hits")

    hits = (found.select("row", F.explode(F.sequence("start", F.col("start") + size - 1)).alias("hit")).distinct()
            .groupBy("row").agg(F.sort_array(F.collect_list("hit")).alias("hits")))
    listed = (found.select("row", "window").distinct().join(windows, "window").groupBy("row")
              .agg(F.sort_array(F.collect_set("item_id")).alias("items")))
    return (marked.select("row", "doc_id", "n_words").join(hits, "row", "left").join(listed, "row", "left")
            .select("doc_id", "n_words", F.coalesce("hits", F.expr("cast(array() as array<bigint>)")).alias("hits"),
                    F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items")))
