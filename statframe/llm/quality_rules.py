"""Quality rules per document and per host, in Spark's own functions only.

A document fails its *base* rules when it is too short or mostly repeats
itself.  Softer rules (symbol noise, repeated lines, odd word lengths) only
count against a document whose host is known to publish poor text: the rule
failures of each host are set against its documents, shrunk towards the rate
of all hosts by a beta prior fitted to the hosts themselves, and a host above
``MAX_HOST_RATE`` is rejected.  A host with few documents thus needs far more
evidence than a large one, and clean documents of a rejected host stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.column import Column

from statframe.llm.staging import as_document, staged
from statframe.sources.tables import read_table

MIN_WORDS = 50
# Most words, in percent, that may lie in repeated three-word windows.
MAX_REPEAT_PERCENT = 50
# Softer limits, applied to documents of rejected hosts.
SOFT_REPEAT_PERCENT = 30
SOFT_SYMBOL_PERCENT = 10
SOFT_DUP_LINE_PERCENT = 30
SOFT_WORD_CHARS = (2.0, 15.0)
# Shrunk share of failing documents above which a host is rejected.
MAX_HOST_RATE = 0.5

_SPACES = "\t\n\x0b\f\r"


def _words(text: Column) -> Column:
    """The maximal runs of characters other than the six ASCII white-space ones."""
    for space in _SPACES:
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def text_statistics(documents: DataFrame, text_col: str = "text", host_col: str = "source",
                    carry: list[str] | None = None) -> DataFrame:
    """Word, symbol and repetition counts of every whole text, without a shuffle.

    Columns: ``document`` (the carried columns), host, n_words, word_chars,
    n_symbols, n_lines (lines with a word), n_dup_lines (those equal to an
    earlier one) and n_repeat_words (words inside three-word windows that the
    text holds at least twice).  A null text counts as empty.

    Windows are compared by sorting them within their row, so a text of n
    words costs n log n however repetitive it is.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    rows = documents.select(as_document(documents, carry),
                            F.col(f"`{host_col}`").alias("host"), text.alias("body"))
    rows = rows.select(
        "document", "host", _words(F.col("body")).alias("words"),
        F.length(F.regexp_replace("body", r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
        F.filter(F.split("body", "\n"), lambda line: F.btrim(line, F.lit(" " + _SPACES)) != "")
        .alias("lines"))
    rows = rows.select(
        "document", "host", "n_symbols",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        # Past the end of the text the second and third word are null, so the
        # last two entries never equal another window.
        F.sort_array(F.arrays_zip(
            "words", F.slice("words", 2, F.size("words")), F.slice("words", 3, F.size("words")),
            F.sequence(F.lit(0), F.size("words"))))
        .cast("array<struct<a:string,b:string,c:string,at:int>>").alias("windows"))

    def same(window: Column, place: Column) -> Column:
        other = F.get("windows", place)
        return (window.c == other.c) & (window.b == other.b) & (window.a == other.a)

    rows = rows.withColumn("repeats", F.sort_array(
        F.filter("windows", lambda w, k: same(w, k + 1) | same(w, k - 1))["at"]))
    # A repeated window covers its three words, less those the next one covers.
    covered = F.transform("repeats", lambda at, k: F.least(
        F.lit(3), F.coalesce(F.get("repeats", k + 1) - at, F.lit(3))))
    return rows.select(
        "document", "host", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines",
        F.aggregate(covered, F.lit(0), lambda total, n: total + n)
        .cast("bigint").alias("n_repeat_words"))


def apply_rules(statistics: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``soft_failed`` to a table of text statistics."""
    mean_chars = F.col("word_chars") / F.greatest("n_words", F.lit(1))
    repeat = 100 * F.col("n_repeat_words")
    base = (F.col("n_words") < MIN_WORDS) | (repeat > MAX_REPEAT_PERCENT * F.col("n_words"))
    soft = ((repeat > SOFT_REPEAT_PERCENT * F.col("n_words"))
            | (100 * F.col("n_symbols") > SOFT_SYMBOL_PERCENT * F.col("word_chars"))
            | (100 * F.col("n_dup_lines") > SOFT_DUP_LINE_PERCENT * F.col("n_lines"))
            | ~mean_chars.between(*SOFT_WORD_CHARS))
    return statistics.withColumns({"base_failed": base, "soft_failed": base | soft})


def host_verdicts(judged: DataFrame, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """One row per host: n_docs, n_failed, failure_rate (shrunk) and host_rejected.

    The beta prior's mean and variance are those of the hosts' own rates, each
    host counting once.  Hosts that do not differ, or a single host, give a
    prior as heavy as the average host.  Documents without a host form one.
    """
    hosts = judged.groupBy("host").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count_if("soft_failed").alias("n_failed"))
    rate = F.col("n_failed") / F.col("n_docs")
    prior = hosts.agg(F.avg(rate).alias("mean"), F.var_samp(rate).alias("variance"),
                      F.avg("n_docs").alias("docs")).first()
    mean, variance = prior["mean"] or 0.0, prior["variance"] or 0.0
    weight = mean * (1 - mean) / variance - 1 if variance > 0 else (prior["docs"] or 1.0)
    weight = max(weight, 1.0)
    shrunk = (F.col("n_failed") + F.lit(mean * weight)) / (F.col("n_docs") + F.lit(weight))
    return hosts.withColumn("failure_rate", shrunk).withColumn(
        "host_rejected", F.col("failure_rate") > max_rate)


def judge_documents(documents: DataFrame, text_col: str = "text", host_col: str = "source",
                    carry: list[str] | None = None,
                    max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Every document with its statistics, its host's verdict and ``kept``.

    One row per input row, repeated rows included.  Columns: ``document`` (the
    carried columns), the statistics, base_failed, soft_failed, failure_rate,
    host_rejected and kept.  Null and empty texts have no words and fail; an
    empty table gives an empty result.

    The texts are measured once: the judged rows are staged, and only they are
    read for the host rates and for the result.
    """
    judged = staged(apply_rules(text_statistics(documents, text_col, host_col, carry)),
                    "quality-rules")
    # A salted host key keeps the join of one very large host spread out.
    salts = 32
    hosts = host_verdicts(judged, max_host_rate).select(
        F.col("host").alias("of_host"), "failure_rate", "host_rejected",
        F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("of_salt"))
    salted = judged.withColumn("salt", F.pmod(F.xxhash64("document", "n_words"), F.lit(salts)))
    joined = salted.join(hosts, F.col("host").eqNullSafe(F.col("of_host"))
                         & (F.col("salt") == F.col("of_salt")))
    return joined.drop("host", "of_host", "salt", "of_salt").withColumn(
        "kept", ~F.col("base_failed") & ~(F.col("host_rejected") & F.col("soft_failed")))


def document_quality(spark, data_dir: str) -> DataFrame:
    """The statistics and verdict of every document, by doc_id."""
    judged = judge_documents(read_table(spark, data_dir, "documents"), carry=["doc_id"])
    return judged.select("document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "soft_failed",
                         "failure_rate", "host_rejected")


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """The documents that pass, with exactly their own columns."""
    return judge_documents(documents).filter("kept").select("document.*")
