"""Fingerprints of documents that add up over their paragraphs.

A paragraph is hashed to a wide vector of counters, and a document's
fingerprint is the sum of these vectors, each counter modulo 2**32.  Sums do
not depend on the order of paragraphs, and inserting or deleting a paragraph adds or subtracts its vector.

* The first ``EXACT`` counters are words of hashes of the whole paragraph: they decide equality.
* The other 64 sum the bits of a hash of each pair of neighbouring words in the
  paragraph.  Read as plus and minus one per pair, they are a random projection
  of the document's word pairs, and the cosine of two such vectors
  estimates that of the documents.

Paragraphs are lines, blank ones included; a null text is one empty line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lograft.llm.storage import shared_folder, stored
from lograft.operators.scan import row_index

EXACT, BITS = 4, 64
LOW = (1 << 32) - 1
#: Documents side by side in one window; they are never all in one task.
NEIGHBOURS = 1024


def _units(paragraph: Column) -> Column:
    """Two hashes of the paragraph, then one for each of its words with the next word."""
    def pairs(words: Column) -> Column:
        return F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1)))

    # The outer array binds the words once; they are not split again for every pair.
    paired = F.flatten(F.transform(F.array(F.split(paragraph, " ")), pairs))
    return F.concat(F.array(F.xxhash64(paragraph), F.xxhash64(F.lit("exact"), paragraph)), paired)


def _counters(place: Column, unit: Column) -> list[Column]:
    """Sums over the units of one document; every sum holds one exact counter or two bits, 32 bits apart."""
    high = F.shiftrightunsigned(unit, 32)
    exact = [F.sum(F.when(place == i // 2, high if i % 2 else unit.bitwiseAND(F.lit(LOW))).otherwise(F.lit(0)))
             for i in range(EXACT)]
    paired = F.when(place < EXACT // 2, F.lit(0)).otherwise(unit)
    bits = [F.sum(F.shiftrightunsigned(paired, i).bitwiseAND(F.lit((1 << 32) + 1))) for i in range(BITS // 2)]
    return [*exact, *bits, F.sum((place >= EXACT // 2).cast("bigint"))]


def fingerprint(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """``keys`` and ``fingerprint``, an array of the counters and the number of word pairs, for each row.

    ``keys`` must tell the rows apart.  If ``texts`` is already partitioned by some of them, nothing is shuffled.
    """
    lines = texts.select(*keys, F.explode(F.split(F.coalesce(text, F.lit("")), "\n")).alias("_line"))
    units = lines.select(*keys, F.posexplode(_units(F.col("_line"))).alias("_index", "_unit"))
    sums = [c.alias(f"_{i}") for i, c in enumerate(_counters(F.col("_index"), F.col("_unit")))]
    low = [F.col(f"_{i}").bitwiseAND(F.lit(LOW)) for i in range(len(sums))]
    high = [F.shiftrightunsigned(f"_{i}", 32) for i in range(EXACT, EXACT + BITS // 2)]
    return units.groupBy(*keys).agg(*sums).select(
        *keys, F.array(*low[:EXACT], *low[EXACT:-1], *high, low[-1]).alias("fingerprint"))


def plus(a: Column, b: Column) -> Column:
    """The fingerprint of two documents' paragraphs together."""
    return F.zip_with(a, b, lambda x, y: (x + y).bitwiseAND(F.lit(LOW)))


def minus(a: Column, b: Column) -> Column:
    """The fingerprint of a document ``a`` without the paragraphs of ``b``."""
    return F.zip_with(a, b, lambda x, y: (x - y).bitwiseAND(F.lit(LOW)))


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine of the word pairs of two documents, 0 to 1; exactly 1 for equal fingerprints."""
    def signed(print_: Column) -> Column:
        pairs = F.element_at(print_, -1)
        return F.transform(F.slice(print_, EXACT + 1, BITS), lambda c: (c * 2 - pairs).cast("double"))

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda total, p: total + p)

    x, y = signed(a), signed(b)
    length = F.sqrt(dot(x, x)) * F.sqrt(dot(y, y))
    cosine = F.when(length > 0, dot(x, y) / length).otherwise(F.lit(0.0))
    return F.when(a == b, F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), cosine)))


def as_text(print_: Column) -> Column:
    """The counters as hexadecimal digits, eight each."""
    return F.array_join(F.transform(print_, lambda c: F.lpad(F.lower(F.hex(c)), 8, "0")), "")


def with_next_document(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text, ...)`` as ``(_group, _place, _guest, doc_id, text, next_text)``.

    The next document is the one with the next ``doc_id`` (by text where ids repeat), and the
    first after the last.  Documents are dealt into ranges of ids; the first of
    each range is also a guest at the end of the range before, so that one
    shuffle brings all neighbours together.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    folder = shared_folder(docs.sparkSession, "neighbours")
    # Ids alone are put in order, by ranges that follow how they are spread.
    ids = docs.select("doc_id").distinct().repartitionByRange("doc_id").withColumn("_range", F.spark_partition_id())
    ids = stored(row_index(stored(ids, folder, "ranges"), ["doc_id"], "_range", "_at"), folder, "ids")
    last = F.lit(((ids.agg(F.max("_at")).first()[0] or 0)) // NEIGHBOURS)
    group = F.expr(f"_at div {NEIGHBOURS}")
    visits = F.when(F.col("_at") % NEIGHBOURS == 0, F.when(F.col("_at") == 0, last).otherwise(group - 1))
    ids = ids.select(F.col("doc_id").alias("_id"), group.alias("_group"), visits.alias("_visits"))
    placed = docs.join(ids, F.col("doc_id").eqNullSafe(F.col("_id")))
    seats = F.array(F.struct(F.col("_group"), F.lit(False).alias("_guest")),
                    F.struct(F.col("_visits").alias("_group"), F.lit(True).alias("_guest")))
    seated = placed.select("doc_id", "text", F.inline(F.filter(seats, lambda s: s["_group"].isNotNull())))
    neighbours = Window.partitionBy("_group").orderBy("_guest", "doc_id", "text")
    return seated.select("_group", F.row_number().over(neighbours).alias("_place"), "_guest", "doc_id", "text",
                         F.lead("text").over(neighbours).alias("next_text"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document, before and after an edit at its end, with their likeness.

    The edit replaces the last quarter of the code points by as many from the
    start of the next document.  Returns ``doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next``.  A null text
    counts as empty; repeated rows are returned as often as they occur; other columns are ignored.
    """
    quarter = F.expr("n_chars div 4").cast("int")
    rows = with_next_document(docs).withColumn("n_chars", F.length("text").cast("bigint"))
    rows = (rows.withColumn("kept", F.left("text", (F.col("n_chars") - quarter).cast("int")))
            .withColumn("new", F.left(F.coalesce("next_text", F.lit("")), quarter))
            .withColumn("edited_sha256", F.sha2(F.concat("kept", "new"), 256)))
    # The edit leaves all lines before the one it cuts: their sum is computed once and serves both versions.
    cut_line = F.substring_index("kept", "\n", -1)
    same = F.length("kept") - F.length(cut_line)
    parts = F.array(F.when(same > 0, F.left("kept", same - 1)), F.substring("text", same + 1, F.length("text")),
                    F.concat(cut_line, "new"))
    facts = ["_group", "_place", "_guest", "doc_id", "n_chars", "edited_sha256"]
    prints = fingerprint(rows.select(*facts, F.posexplode(parts).alias("_part", "_text")).where(
        "_text is not null"), [*facts, "_part"], "_text")
    shared, old, new = (F.max(F.when(F.col("_part") == i, F.col("fingerprint"))) for i in range(3))
    both = prints.groupBy(*facts).agg(shared.alias("shared"), old.alias("old"), new.alias("new")).select(
        *facts, *[F.coalesce(plus(F.col("shared"), F.col(part)), F.col(part)).alias(name)
                  for part, name in (("old", "own"), ("new", "edited"))])
    after = Window.partitionBy("_group").orderBy("_place")
    return both.withColumn("next", F.lead("own").over(after)).where(~F.col("_guest")).select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"))
