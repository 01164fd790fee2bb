"""Quality rules on whole texts, and on lines that many documents of a host share. SQL functions only.

A line is frequent if more than MIN_DOCUMENTS documents of its host and more than HOST_SHARE of them have it, or
more than MANY_DOCUMENTS of them, however large the host is.
Lines are compared by a hash of their words, in lower case. Frequent lines are taken out, and what is left is judged: a
document is rejected if under LEAST_WORDS words or under LEAST_LEFT of its words remain. So is one that fails the base
rules as a whole: under LEAST_WORDS words, or over half of them inside three-word sequences that it repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.llm.frames import same

MIN_DOCUMENTS = 10
HOST_SHARE = 0.02
MANY_DOCUMENTS = 1000
LEAST_WORDS = 50
LEAST_LEFT = 0.3
_SPACE = " \t\n\x0b\x0c\r"
_SPACES = r"[\x20\x09-\x0D]+"


def once(value: Column, use) -> Column:
    """use(value), with the value computed once."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, _SPACES), lambda w: w != "")


def lines_of(text: Column) -> Column:
    """The lines that have a word."""
    return F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_SPACE)) != "")


def repeated_words(words: Column) -> Column:
    """How many words stand in a three-word sequence that the text has twice or more."""

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda at, k: F.when(k == 0, 3).otherwise(F.least(F.lit(3), at - places[k - 1])))
        return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

    def from_sorted(found: Column) -> Column:
        def repeats(x: Column, k: Column) -> Column:
            return ((k > 0) & (F.get(found, k - 1)["h"] == x["h"])) | F.coalesce(F.get(found, k + 1)["h"] == x["h"], F.lit(False))

        return once(F.sort_array(F.transform(F.filter(found, repeats), lambda x: x["at"])), covered)

    def from_sequences(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, k: F.struct(h.alias("h"), k.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(once(placed, from_sorted))

    def from_words(hashes: Column) -> Column:
        sequences = F.transform(F.slice(hashes, 1, F.size(hashes) - 2), lambda h, k: F.xxhash64(h, hashes[k + 1], hashes[k + 2]))
        return F.when(F.size(hashes) < 4, 0).otherwise(once(sequences, from_sequences))

    return once(F.transform(words, lambda w: F.xxhash64(w)), from_words)


def text_counts(text: Column) -> Column:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text, as a struct."""

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            once(lines_of(text), lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
        )

    return once(words_of(text), counts)


def frequent_line_words(docs: DataFrame) -> DataFrame:
    """doc_id, frequent_lines (the numbers, among lines with a word, of those to take out), n_frequent_words."""

    def described(line: Column) -> Column:
        return once(words_of(line), lambda words: F.struct(F.xxhash64(F.lower(F.array_join(words, " "))).alias("hash"), F.size(words).alias("n")))

    lines = docs.select("doc_id", "host", F.posexplode(F.transform(lines_of(F.col("text")), described)).alias("pos", "line"))
    lines = lines.select("doc_id", "host", "pos", "line.hash", "line.n")
    own = docs.select("doc_id", "host", F.explode(F.array_distinct(F.transform(lines_of(F.col("text")), lambda line: described(line)["hash"]))).alias("hash"))
    hosts = docs.groupBy(F.col("host").alias("_host")).agg(F.count_distinct("doc_id").alias("n_host"))
    frequent = own.groupBy("host", "hash").agg(F.count_distinct("doc_id").alias("n_documents")).where(F.col("n_documents") > MIN_DOCUMENTS)
    frequent = frequent.join(hosts, F.col("host") == F.col("_host")).where(F.col("n_documents") > F.least(HOST_SHARE * F.col("n_host"), F.lit(MANY_DOCUMENTS)))
    frequent = frequent.select(F.col("host").alias("_host"), F.col("hash").alias("_hash"))
    found = lines.join(frequent, (F.col("host") == F.col("_host")) & (F.col("hash") == F.col("_hash")))
    found = found.groupBy("doc_id").agg(F.collect_set(F.struct("pos", "n")).alias("found"))
    total = F.aggregate("found", F.lit(0).cast("long"), lambda total, x: total + x["n"])
    return found.select("doc_id", F.sort_array("found.pos").alias("frequent_lines"), total.alias("n_frequent_words"))


def judge_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """doc_id, the counts of text_counts, base_failed, kept, frequent_lines, n_frequent_words.

    Null and empty texts have no words and fail. A null host is a host of its own. Rows that share a doc_id
    count as one document and should be equal. Columns other than doc_id, text and the host are not read.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"))
    found = frequent_line_words(docs).withColumnRenamed("doc_id", "_id")
    counts = docs.select("doc_id", F.inline(F.array(text_counts(F.col("text")))))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("n_frequent_words", F.lit(0))
    judged = counts.join(found, same(counts["doc_id"], found["_id"]), "left").drop("_id")
    return judged.withColumns({"base_failed": failed, "kept": ~failed & (left >= F.greatest(F.lit(LEAST_WORDS), LEAST_LEFT * F.col("n_words")))})


def take_out_lines(docs: DataFrame, host: str = "source") -> DataFrame:
    """doc_id, text, kept: every document without its frequent lines, and whether what is left passes.

    Lines without a word go as well. Of rows that share a doc_id, one is returned.
    """
    judged = judge_documents(docs, host).select(F.col("doc_id").alias("_id"), "kept", "frequent_lines").dropDuplicates(["_id"])
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).dropDuplicates(["doc_id"])
    frequent = F.coalesce("frequent_lines", F.array().cast("array<int>"))
    left = F.array_join(F.filter(lines_of(F.col("text")), lambda line, k: ~F.array_contains(frequent, k)), "\n")
    return texts.join(judged, same(texts["doc_id"], judged["_id"])).select("doc_id", left.alias("text"), "kept")
