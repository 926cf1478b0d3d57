"""Lines that many documents repeat, found through levelled sorted runs of line hashes.

Documents are taken in batches, from the greatest ids down.  Each batch's line
hashes are sorted into a run of their own, without those that earlier runs have
already settled: a hash is settled once enough documents hold it, and the
greatest of their ids is then known too.  Two runs of one level are merged into
one run of the next level, so there are few runs however many batches came.

All runs are bucketed by hash alike, so batches meet them, and they meet each
other, without being shuffled again.  Everything is done in Spark's own functions.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.column import Column

from statframe.llm.staging import as_document, staged
from statframe.session import scratch_path
from statframe.sources.tables import read_table

# Shorter lines are left alone however often they occur.
MIN_CHARS = 20
# Documents that must hold a line before it counts as repeated.
MIN_DOCUMENTS = 3
BATCHES = 4

_SPACES = " \t\n\x0b\f\r"
# Two hashes of 64 bits with different seeds stand for a line.
HASHES = ["hash", "second_hash"]


def line_key(line: Column) -> Column:
    """A line without outer ASCII white space and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(_SPACES)), string.ascii_uppercase,
                       string.ascii_lowercase)


class LineRuns:
    """Runs of (hashes, documents, last_id), each sorted and bucketed by hash."""

    def __init__(self, spark: SparkSession, min_documents: int = MIN_DOCUMENTS):
        self.spark, self.folder = spark, scratch_path(spark, "line-runs")
        self.min_documents = min_documents
        # The buckets match the shuffled partitions, so a run is written as it comes.
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: dict[int, DataFrame] = {}
        self.tables: list[str] = []

    def add(self, lines: DataFrame) -> None:
        """Add a batch: rows of (hashes, id), one for each document and line.

        No id of the batch may be greater than one added before.
        """
        run = lines.groupBy(*HASHES).agg(
            F.count(F.lit(1)).alias("documents"), F.max("id").alias("last_id"))
        for earlier in self.levels.values():
            settled = earlier.filter(F.col("documents") >= self.min_documents)
            run = run.join(settled.select(*HASHES), HASHES, "left_anti")
        run, level = self._written(run), 0
        while level in self.levels:
            run, level = self._written(self._merged(self.levels.pop(level), run)), level + 1
        self.levels[level] = run

    def _written(self, run: DataFrame) -> DataFrame:
        name = f"line_run_{uuid.uuid4().hex}"
        (run.write.bucketBy(self.buckets, *HASHES).sortBy(*HASHES)
         .option("path", f"{self.folder}/{name}").saveAsTable(name))
        self.tables.append(name)
        return self.spark.table(name)

    @staticmethod
    def _merged(one: DataFrame, other: DataFrame) -> DataFrame:
        other = other.withColumnsRenamed({"documents": "more", "last_id": "other_last"})
        return one.join(other, HASHES, "full").select(
            *HASHES, (F.coalesce("documents", F.lit(0)) + F.coalesce("more", F.lit(0)))
            .alias("documents"), F.greatest("last_id", "other_last").alias("last_id"))

    def repeated(self) -> DataFrame:
        """The hashes that enough documents hold, with the greatest id among them."""
        run, *others = [self.levels[level] for level in sorted(self.levels)]
        for other in others:
            run = self._written(self._merged(run, other))
        self.levels = {max(self.levels): run}
        return run.filter(F.col("documents") >= self.min_documents)

    def close(self) -> None:
        """Forget the runs' table names; the files stay in the scratch folder."""
        for name in self.tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def _hashed_lines(rows: DataFrame, min_chars: int) -> DataFrame:
    """Long enough lines of each document: id, text_hash, at, hashes, is_first in its document."""
    def hashed(key: Column, at: Column) -> Column:
        return F.when(F.length(key) >= min_chars, F.struct(
            F.xxhash64(key).alias(HASHES[0]), F.xxhash64(F.lit(1), key).alias(HASHES[1]),
            at.alias("at")))

    # Equal lines of a document stand side by side once sorted.
    keys = F.transform(F.split("text", "\n", -1), line_key)
    lines = rows.select("id", "text_hash", F.sort_array(F.transform(keys, hashed)).alias("lines"))
    # The outer form spares Spark a filter that would hash all lines once more.
    lines = lines.select("id", "text_hash", "lines", F.posexplode_outer("lines").alias(
        "place", "line")).filter("line IS NOT NULL")
    before = F.get("lines", F.col("place") - 1)
    is_first = ~F.coalesce((before[HASHES[0]] == F.col("line")[HASHES[0]])
                           & (before[HASHES[1]] == F.col("line")[HASHES[1]]), F.lit(False))
    return lines.select("id", "text_hash", "line.*", is_first.alias("is_first"))


def drop_repeated_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        carry: list[str] | None = None, min_chars: int = MIN_CHARS,
                        min_documents: int = MIN_DOCUMENTS, batches: int = BATCHES) -> DataFrame:
    """Every document without the lines that a document of greater id repeats.

    Lines are compared without outer white space and by A-Z in lower case.  A
    line of at least ``min_chars`` characters that ``min_documents`` documents
    hold stays only in the one of greatest id, there as often as it occurs.

    One row per input row.  Columns: ``document`` (the carried columns, default
    all), n_lines, n_dropped and kept_text.  A null or empty text is one empty
    line.  Each row counts as a document of its own; rows that share the
    greatest id all keep the line.  A missing id is below all others.  An empty
    table gives an empty result.
    """
    spark = documents.sparkSession
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    rows = documents.select(as_document(documents, carry), F.col(f"`{id_col}`").alias("id"),
                            F.xxhash64(text).alias("text_hash"), text.alias("text"))
    # Only the ids are read for the bounds between the batches.
    shares = [1 - k / batches for k in range(1, batches)]
    bounds = shares and rows.agg(F.percentile_approx("id", shares, 10_000)).first()[0] or []
    batch = sum((F.coalesce((F.col("id") < bound).cast("int"), F.lit(1)) for bound in bounds),
                F.lit(0))
    path = scratch_path(spark, "line-hashes")
    _hashed_lines(rows, min_chars).withColumn("batch", batch).write.partitionBy("batch").parquet(path)
    schema = rows.select("id", "text_hash").schema.simpleString()[len("struct<"):-1].replace(":", " ")
    lines = spark.read.schema(f"{schema}, {HASHES[0]} long, {HASHES[1]} long, at int, "
                              "is_first boolean, batch int").parquet(path)

    runs = LineRuns(spark, min_documents)
    for number in range(len(bounds) + 1):
        runs.add(lines.filter((F.col("batch") == number) & F.col("is_first")))
    repeated = staged(runs.repeated().select(*HASHES, "last_id"), "repeated-lines")
    runs.close()

    dropped = (lines.join(repeated, HASHES).filter(~F.col("id").eqNullSafe(F.col("last_id")))
               .groupBy(F.col("id").alias("in_id"), F.col("text_hash").alias("in_text"))
               .agg(F.sort_array(F.collect_set("at")).alias("dropped")))
    found = rows.join(dropped, F.col("id").eqNullSafe(F.col("in_id"))
                      & (F.col("text_hash") == F.col("in_text")), "left")
    found = found.select("document", "text", F.split("text", "\n", -1).alias("lines"),
                         F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"))

    def between(_: Column, k: Column) -> Column:
        """The lines from one dropped line to the next."""
        start = F.coalesce(F.get("dropped", k - 1) + 1, F.lit(0))
        return F.slice("lines", start + 1, F.coalesce(F.get("dropped", k), F.size("lines")) - start)

    kept = F.flatten(F.transform(F.sequence(F.lit(0), F.size("dropped")), between))
    return found.select(
        "document", F.size("lines").cast("long").alias("n_lines"),
        F.size("dropped").cast("long").alias("n_dropped"),
        F.when(F.size("dropped") == 0, F.col("text")).otherwise(F.array_join(kept, "\n"))
        .alias("kept_text"))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts of every document and a digest of the text without repeated lines."""
    kept = drop_repeated_lines(read_table(spark, data_dir, "documents"), carry=["doc_id"])
    return kept.select("document.doc_id", "n_lines", "n_dropped",
                       F.sha2("kept_text", 256).alias("kept_sha256"))
