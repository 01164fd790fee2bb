"""Fingerprints that add up: a homomorphic multiset hash of a text's sentences, in SQL functions only.

Paragraphs (lines) are taken sentence by sentence. Each sentence is hashed to 126 bits, and coordinate j of
the text's vector counts the sentences whose bit j is set, modulo 2**20. So the order of sentences does not
matter, and a vector can be updated by adding or subtracting the vectors of inserted or deleted parts. Three
coordinates share a 64-bit number, each with a spare bit above it that takes the carry and is cleared.

Two different sentences agree in a bit by chance half the time. Counting set bits as +1 and others as -1, the
product of two vectors therefore estimates how many sentences the texts share, with an error of about 9 %.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.llm.frames import texts_by_id

_LANE = 21
_ONES = 1 | 1 << _LANE | 1 << 2 * _LANE
_MODULUS = (1 << (_LANE - 1)) - 1
_GUARD = _MODULUS * _ONES
_WIDTH = 2 * _LANE


def text_vector(text: Column) -> Column:
    """The vector of a text: the number of its sentences, then 42 numbers of three coordinates each."""
    sentences = F.filter(F.split(text, r"(?<=[.!?])[ \t]+|\n"), lambda s: s != "")

    def sums(hashes: Column) -> Column:
        def one(bit: int) -> Column:
            return F.aggregate(hashes, F.lit(0).cast("long"), lambda total, h: (total + F.shiftrightunsigned(h, bit).bitwiseAND(F.lit(_ONES))).bitwiseAND(F.lit(_GUARD)))

        return F.array(*(one(bit) for bit in range(_LANE)))

    def whole(found: Column) -> Column:
        hashes = [F.transform(found, lambda s: F.xxhash64(s)), F.transform(found, lambda s: F.xxhash64(s, F.lit(1)))]
        halves = [F.transform(F.array(h), sums)[0] for h in hashes]
        return F.concat(F.array(F.size(found).cast("long")), *halves)

    return F.transform(F.array(sentences), whole)[0]


def add_vectors(a: Column, b: Column) -> Column:
    """The vector of both texts' sentences together."""
    return F.zip_with(a, b, lambda x, y: (x + y).bitwiseAND(F.lit(_GUARD)))


def subtract_vectors(a: Column, b: Column) -> Column:
    """The vector of the first text after the second one's sentences are deleted from it."""
    carry = F.lit((_MODULUS + 1) * _ONES)
    return F.zip_with(a, b, lambda x, y: (x.bitwiseOR(carry) - y).bitwiseAND(F.lit(_GUARD)))


def fingerprint(vector: Column) -> Column:
    """The vector as text: 16 hexadecimal digits for each number."""
    return F.array_join(F.transform(vector, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")


def signs(vector: Column) -> Column:
    """Each coordinate as set bits minus other bits."""
    rest = F.slice(vector, 2, _WIDTH)

    def lane(shift: int) -> Column:
        return F.transform(rest, lambda x: F.shiftright(x, shift).bitwiseAND(F.lit(_MODULUS)) * 2 - vector[0])

    return F.concat(*(lane(k * _LANE) for k in range(3)))


def likeness(a: Column, b: Column) -> Column:
    """The estimated share of sentences that two texts have in common, 0 to 1, from their signs. Empty texts are alike."""

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: (p * q).cast("double")), F.lit(0.0), lambda total, p: total + p)

    size = dot(a, a) + dot(b, b)
    return F.when(size == 0, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), 2 * dot(a, b) / size)))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add next_<column> of the document with the next larger doc_id; after the last comes the first.

    Documents are divided by ranges of doc_id, as many as shuffle partitions times four, so no task sorts the
    whole table. Each range also gets a copy of the first document of the next one.
    """
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted(set(docs.select(F.col("doc_id").cast("double").alias("id")).approxQuantile("id", [k / parts for k in range(1, parts)], 1 / (4 * parts))))
    limits = F.array(*(F.lit(b) for b in bounds)) if bounds else F.array().cast("array<double>")
    part = F.coalesce(F.size(F.filter(limits, lambda b: b <= F.col("doc_id"))), F.lit(0)) if bounds else F.lit(0)
    firsts = docs.groupBy(part.alias("part")).agg(F.min("doc_id").alias("first")).orderBy("part").collect()  # one row for each range
    copies = {row["first"]: firsts[k - 1]["part"] for k, row in enumerate(firsts) if row["first"] is not None}
    other = F.element_at(F.create_map(*(F.lit(x) for pair in copies.items() for x in pair)), F.col("doc_id")) if copies else F.lit(None).cast("int")
    placed = docs.select("*", F.posexplode(F.array_compact(F.array(part, other))).alias("copy", "part"))
    order = Window.partitionBy("part").orderBy("copy", "doc_id")
    return placed.select("*", *(F.lead(c).over(order).alias(f"next_{c}") for c in columns)).where("copy = 0").drop("copy", "part")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, and the text whose second half is replaced by the start of the next document.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next. Null texts
    are empty. Columns other than doc_id (a number) and text are not read.
    """
    own = texts_by_id(docs).withColumn("vector", text_vector(F.col("text")))
    rows = with_next(own, ["text", "vector"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.left("text", F.length("text") - half), F.left("next_text", half))
    rows = rows.select("doc_id", F.length("text").cast("long").alias("n_chars"), edited.alias("edited"), "vector", "next_vector")
    rows = rows.withColumn("edited_vector", text_vector(F.col("edited")))

    def near(other: str) -> Column:
        return F.transform(F.array(F.struct(signs(F.col("vector")).alias("a"), signs(F.col(other)).alias("b"))), lambda v: likeness(v["a"], v["b"]))[0]

    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("vector")).alias("fingerprint"),
        fingerprint(F.col("edited_vector")).alias("edited_fingerprint"),
        near("edited_vector").alias("near_edited"),
        near("next_vector").alias("near_next"),
    )
