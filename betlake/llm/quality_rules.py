"""Quality rules for documents, judged together with the host that a document comes from.

Every text is measured by plain rules. Failures are counted by host, and each host's failure rate is
shrunk towards the rate of all hosts by a beta prior fitted to the hosts themselves, so a host with few
documents is judged mostly by what is usual. The verdict on the host then joins back to its documents:
a host of almost nothing but failures loses all of them, and one of almost none is forgiven its few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from betlake.llm.text import once, table, words

LEAST_WORDS = 20
MOST_REPEATED = 30  # words in repeated windows, per 100 words
MOST_SYMBOLS = 30  # markup symbols, per 100 words
MOST_COPIED_LINES = 50  # copied lines, per 100 lines
WINDOW = 8
FEW_HOSTS = 100_000  # so many verdicts (a few MB) go to every executor; more are joined by a shuffle


def _repeated(hashes: Column) -> Column:
    """How many words lie in windows of WINDOW words that occur twice or more; overlapping windows count a word once."""
    # past the last whole window come shorter ones, each of another length, which equal none
    windows = F.transform(hashes, lambda x, i: F.xxhash64(x, *[F.get(hashes, i + k) for k in range(1, WINDOW)]))

    def covered(found: Column) -> Column:
        sorted_ = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda p, x, i: (F.get(p, i - 1)["h"] == x["h"]) | (F.get(p, i + 1)["h"] == x["h"])
        again = once(sorted_, lambda p: F.filter(p, lambda x, i: F.coalesce(same(p, x, i), F.lit(False))))
        return once(F.array_sort(F.transform(again, lambda x: x["i"])), lambda at: F.aggregate(
            F.transform(at, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW)))),
            F.lit(0), lambda a, b: a + b))

    return once(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))


def measure(text: Column) -> Column:
    """What the rules count in a text, as a struct; a null text is an empty one."""
    text = F.coalesce(text, F.lit(""))
    lines = F.transform(F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")), lambda x: F.xxhash64(x))
    count = lambda value, name: value.cast("long").alias(name)
    return once(F.transform(words(text), lambda w: F.xxhash64(w)), lambda h: once(lines, lambda x: F.struct(
        count(F.size(h), "n_words"), count(_repeated(h), "n_repeat_words"),
        count(F.length(F.translate(text, " \t\n\x0b\x0c\r", "")), "word_chars"),
        count(F.regexp_count(text, F.lit("[#*$%&|<>]")), "n_symbols"),
        count(F.size(x), "n_lines"), count(F.size(x) - F.size(F.array_distinct(x)), "n_dup_lines"))))


def base_failed(m: Column) -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (m["n_words"] < LEAST_WORDS) | (m["n_repeat_words"] * 100 > m["n_words"] * MOST_REPEATED)


def grade(m: Column) -> Column:
    """2 where the base rules fail, 1 where only the style does (markup symbols, copied lines), else 0."""
    style = (m["n_symbols"] * 100 > m["n_words"] * MOST_SYMBOLS) | (m["n_dup_lines"] * 100 > m["n_lines"] * MOST_COPIED_LINES)
    return F.when(base_failed(m), 2).when(style, 1).otherwise(0)


def host_verdicts(graded: DataFrame, host_col: str, grade_col: str, forgive: float = 0.02,
                  reject: float = 0.9) -> DataFrame:
    """(__host, __rate, __grades) of every host: its shrunk failure rate, and the grades under which documents stay.

    A host under the rate ``forgive`` keeps documents that fail by their style alone; one over ``reject`` keeps
    none. The prior is the beta distribution with the mean and variance of the hosts' own rates, weighted by
    their documents. Documents without a host are in none.
    """
    hosts = (graded.where(F.col(host_col).isNotNull()).groupBy(F.col(host_col).alias("__host"))
             .agg(F.count_if(F.col(grade_col) > 0).alias("bad"), F.count(F.lit(1)).alias("n")).checkpoint())
    rate = F.col("bad") / F.col("n")
    bad, n, squares, count = (float(x or 0) for x in hosts.agg(
        F.sum("bad"), F.sum("n"), F.sum(F.col("n") * rate * rate), F.count(F.lit(1))).first())
    mean = (bad + 0.5) / (n + 1)
    # what the rates vary by beyond the chance that so few documents bring
    variance = max((squares / n if n else 0) - mean * mean - mean * (1 - mean) * count / max(n, 1), 1e-4)
    strength = max(mean * (1 - mean) / variance - 1, 1.0)
    shrunk = (F.col("bad") + mean * strength) / (F.col("n") + strength)
    judged = hosts.select("__host", shrunk.alias("__rate")).withColumn(
        "__grades", F.when(F.col("__rate") > reject, 0).when(F.col("__rate") < forgive, 2).otherwise(1))
    return F.broadcast(judged) if count <= FEW_HOSTS else judged


def passing(docs: DataFrame, text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns.

    Null, empty and very short texts go. Repeated rows are judged alike. A document without a host is judged by
    its text alone. The texts are read twice and never shuffled.
    """
    graded = docs.withColumn("__grade", once(measure(docs[text_col]), grade))
    hosts = host_verdicts(graded, host_col, "__grade")
    return graded.join(hosts, graded[host_col] == hosts["__host"], "left").where(
        F.col("__grade") < F.coalesce("__grades", F.lit(1))).select(*[graded[c] for c in docs.columns])


def document_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with what the rules count, whether it fails the base rules, and whether it is kept."""
    docs = table(spark, folder, "documents")
    measured = docs.select("doc_id", "source", measure(docs["text"]).alias("m")).withColumn(
        "grade", grade(F.col("m"))).checkpoint()
    hosts = host_verdicts(measured, "source", "grade")
    return measured.join(hosts, measured["source"] == hosts["__host"], "left").select(
        "doc_id", *[F.col(f"m.{c}") for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        base_failed(F.col("m")).alias("base_failed"), (F.col("grade") < F.coalesce("__grades", F.lit(1))).alias("kept"), F.col("__rate").alias("host_rate"))
