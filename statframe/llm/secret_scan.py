"""Leaked credentials in texts: wide candidates, narrowed by a random forest.

Candidates are values assigned to a credential's name, keys of known formats,
private-key blocks, and any long run of token characters with a digit.  The last
catch many harmless strings too: card and order numbers, digests, ids.
A random forest removes those.  It sees the candidate's length, how its
characters change between kinds, how much of it is made of common words, the
document's path and the neighbouring words.  All steps run in Spark's own
functions and its machine-learning library.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statframe.llm.staging import staged
from statframe.sources.tables import read_table

# Names whose assigned value is a credential, and what stands between the two.
SECRET_NAME = ("(?i:token|secret|passw(?:or)?d|passphrase|pwd|api[_-]?key|access[_-]?key|"
               "secret[_-]?key|private[_-]?key|credential)")
QUOTED_VALUE = SECRET_NAME + r"[\"']?\s{0,3}[=:]\s{0,3}[\"']"
PLAIN_VALUE = SECRET_NAME + r"(?:=|: {1,3})"
# Keys that their own form gives away, and whole blocks of private keys.
KNOWN_KEY = (r"(?<![A-Za-z0-9])(?:A[KS]IA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|github_pat_\w{22,}+|"
             r"glpat-[\w-]{20,}+|xox[abeoprs]-[\w-]{10,}+|AIza[\w-]{35}|"
             r"[rs]k_(?:live|test)_[A-Za-z0-9]{16,}+|eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+)"
             r"(?![A-Za-z0-9])")
KEY_BLOCK = (r"-----BEGIN (?:[A-Z]+ ){0,3}PRIVATE KEY(?: BLOCK)?-----[\s\S]*?"
             r"-----END (?:[A-Z]+ ){0,3}PRIVATE KEY(?: BLOCK)?-----")
# The short look back comes first, as the long one is slow.
CANDIDATE = "|".join([
    KEY_BLOCK, rf"(?<=\")(?<={QUOTED_VALUE})[^\"\r\n]++", rf"(?<=')(?<={QUOTED_VALUE})[^'\r\n]++",
    rf"(?<=[= ])(?<={PLAIN_VALUE})(?=\S{{0,99}}[0-9])[^\s\"'&;,<>)]++", KNOWN_KEY,
    r"[A-Za-z0-9+/_-]{16,}+={0,2}"])
CANDIDATE_TEXT = "|".join([r"[0-9][A-Za-z0-9+/_-]{7}|[A-Za-z0-9+/_-]{7}[0-9]", QUOTED_VALUE,
                           PLAIN_VALUE, KNOWN_KEY, "PRIVATE KEY"])
MASK = "[SECRET]"
MIN_PROBABILITY = 0.5

# The forest is fitted on this part of the different findings of each label (those of least
# hash), but on so many at least, if there are, and at most.
FITTED_SHARE = 0.25
MIN_LABELLED, MAX_LABELLED = 20, 20_000
N_TREES = 40
DEPTH = 5

# Words that name a credential, and words next to long strings that are none.
CREDENTIAL_WORDS = "token|secret|passw|pwd|api.?key|access.?key|private.?key|auth|credential|bearer"
HARMLESS_WORDS = "sha\\d*|md5|commit|digest|checksum|hash|uuid|guid|isbn|order|invoice|phone|card|build"
# Values that stand for one still to be filled in.
PLACEHOLDER = r"(?i)^(?:<.*>|\$?\{.*\}|x+|\*+|your[_-].*|change[_-]?me.*|example.*|placeholder.*)$"
# Common parts of names, which random strings rarely hold.
DICTIONARY = ("the|and|for|with|this|that|from|have|name|user|data|file|path|test|example|sample|value|"
              "table|index|image|page|version|config|default|string|number|key|type|list|item|date|time")


def find_candidates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    path_col: str = "source") -> DataFrame:
    """Every candidate of every whole text, with the text around it.

    Columns: id, text_key (hash of the text), place (number of the run in the
    text), candidate, before, after and path.  Null texts have none.
    """
    text = F.col(f"`{text_col}`")
    rows = documents.filter(text.rlike(CANDIDATE_TEXT)).select(
        F.col(f"`{id_col}`").alias("id"), F.xxhash64(text).alias("text_key"),
        F.col(f"`{path_col}`").cast("string").alias("path"),
        F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("runs"),
        # One more part than runs: what stands before, between and after them.
        F.split(text, CANDIDATE, -1).alias("parts"))
    found = rows.select("id", "text_key", "path", "parts", "runs", F.posexplode("runs").alias(
        "place", "candidate"))
    return found.select(
        "id", "text_key", "place", "candidate",
        F.right(F.concat(F.coalesce(F.get("runs", F.col("place") - 1), F.lit("")),
                         F.get("parts", F.col("place"))), F.lit(60)).alias("before"),
        F.left(F.get("parts", F.col("place") + 1), F.lit(40)).alias("after"),
        F.coalesce("path", F.lit("")).alias("path")).filter(
        F.col("candidate").rlike("[0-9]") | is_known_key() | is_named())


def is_known_key() -> Column:
    """Whether a finding is a secret by its own form, wherever it stands."""
    return F.col("candidate").rlike(f"{KNOWN_KEY}|^-----BEGIN ")


def is_named() -> Column:
    """Whether a finding is assigned to the name of a credential."""
    return F.col("before").rlike(f"(?:{QUOTED_VALUE}|{PLAIN_VALUE})$")


def _matches(text: str, pattern: str) -> Column:
    return F.col(text).rlike(pattern).cast("double")


def finding_features() -> Column:
    """What the forest sees of a finding, as an array of doubles."""
    length = F.length("candidate")
    kept = F.length(F.regexp_replace(F.lower("candidate"), DICTIONARY, ""))
    kinds = (r"(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])", r"(?<=[a-z])(?=[A-Z])", r"[+/_-]")
    return F.array(
        is_named().cast("double"),
        length.cast("double"),
        *[F.regexp_count("candidate", F.lit(kind)) / length for kind in kinds],
        F.regexp_count("candidate", F.lit("[0-9]")) / length,
        F.size(F.array_distinct(F.split("candidate", ""))) / length,
        1 - kept / length,
        _matches("path", r"(?i)test|example|sample|mock|docs?/"),
        _matches("path", r"(?i)\.env|\.ya?ml|\.json|\.ini|\.conf|\.properties"),
        _matches("before", rf"(?i)({CREDENTIAL_WORDS})\W*\w*\W*$"),
        _matches("before", rf"(?i)\b({HARMLESS_WORDS})\b\W*\w*\W*$"),
        _matches("before", r"[=:]\s*[\"']?$"),
        _matches("before", r"[\"']$") * _matches("after", r"^[\"']"),
        _matches("before", r"(?i)https?://\S*$"))


def label_by_context(candidates: DataFrame) -> DataFrame:
    """Labelled findings from contexts that leave little doubt, for want of checked ones.

    A value assigned to the name of a credential is a secret, unless it is a
    placeholder.  Of the rest, a string of digits alone, one in a web address,
    and one that neither follows a credential's name nor is assigned to anything
    are not.  Others stay unlabelled.  These labels only teach the forest; the
    verdict on every finding is the forest's own.
    """
    named = is_named() | F.col("before").rlike(
        rf"(?i)({CREDENTIAL_WORDS})\w*[\"']?\s*[=:]\s*[\"']$")
    harmless = (F.col("candidate").rlike(r"^[0-9]+$") | F.col("before").rlike(r"(?i)https?://\S*$")
                | ~(F.col("before").rlike(r"[=:]\s*[\"']?$")
                    | F.col("before").rlike(rf"(?i)({CREDENTIAL_WORDS})\W*\w*\W*$")))
    label = (F.when(F.col("candidate").rlike(PLACEHOLDER), 0.0).when(is_named(), 1.0)
             .when(harmless, 0.0).when(named, 1.0))
    return candidates.filter(~is_known_key()).withColumn("label", label).filter("label IS NOT NULL")


def score_findings(candidates: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``probability`` of being a secret, by a forest fitted to labelled findings.

    ``labelled`` has the columns of candidates and ``label`` (1 or 0).  With
    labels of one kind only, every candidate gets that label; without any, 1,
    so that nothing passes unseen.
    """
    # Copies count once, and each label has its own sample, so that neither many copies nor many
    # harmless strings leave rare secrets out.
    different = staged(labelled.select(
        F.col("label").cast("double").alias("label"), finding_features().alias("features"),
        F.xxhash64("candidate", "before", "after").alias("order")).groupBy("label", "order").agg(
        F.min("features").alias("features")), "different-findings")
    there = {row["label"]: row["count"] for row in different.groupBy("label").count().collect()}
    samples = [different.filter(F.col("label") == label).orderBy("order").limit(
        min(MAX_LABELLED, max(MIN_LABELLED, int(FITTED_SHARE * there.get(label, 0)))))
        for label in (0.0, 1.0)]
    sample = staged(samples[0].union(samples[1]), "labelled-findings")
    sizes = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return candidates.withColumn("probability", F.lit(next(iter(sizes), 1.0)))
    weight = F.when(F.col("label") == 1, 1 / sizes[1.0]).otherwise(1 / sizes[0.0])
    forest = RandomForestClassifier(
        numTrees=N_TREES, maxDepth=DEPTH, seed=7, weightCol="weight",
        featureSubsetStrategy="0.7").fit(sample.select(
            "label", array_to_vector("features").alias("features"),
            (weight * sum(sizes.values()) / 2).alias("weight")))
    scored = forest.transform(candidates.select(
        F.struct("*").alias("finding"), array_to_vector(finding_features()).alias("features")))
    return scored.select("finding.*", vector_to_array("probability")[1].alias("probability"))


def scan_secrets(documents: DataFrame, labelled: DataFrame | None = None, id_col: str = "doc_id",
                 text_col: str = "text", path_col: str = "source") -> DataFrame:
    """All candidates with their probability and ``is_secret``.

    The forest decides on every candidate but keys of a known form, which are
    certain.  Without labelled findings of the caller's own it learns from those
    that ``label_by_context`` finds in the documents.  Repeated rows give
    repeated findings; an empty table gives an empty result.
    """
    candidates = staged(find_candidates(documents, id_col, text_col, path_col), "secrets")
    scored = score_findings(candidates,
                            label_by_context(candidates) if labelled is None else labelled)
    probability = F.when(is_known_key(), 1.0).otherwise(F.col("probability"))
    return scored.withColumn("probability", probability).withColumn(
        "is_secret", F.col("probability") >= MIN_PROBABILITY)


def document_secrets(spark, data_dir: str) -> DataFrame:
    """Every candidate of every document with its verdict; values as digests only."""
    found = scan_secrets(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "place",
                        F.length("candidate").alias("n_chars"),
                        F.sha2("candidate", 256).alias("value_sha256"), "probability", "is_secret")


def mask_secrets(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with each secret replaced by ``MASK``; all rows and columns stay.

    Only documents that hold a secret are joined; the others pass the scan.
    """
    secrets = scan_secrets(documents, id_col=id_col, text_col=text_col).filter("is_secret")
    # Long values are masked wherever they stand, longer ones first, as one may be part of another.
    # Short ones are masked in their place only, as they may be common words.
    values = F.sort_array(F.collect_set(F.when(F.length("candidate") >= 16, F.struct(
        F.length("candidate").alias("n"), "candidate"))), asc=False)["candidate"]
    secrets = secrets.groupBy("id", "text_key").agg(
        values.alias("values"), F.collect_set("place").alias("places"))
    text = F.col(f"`{text_col}`")
    suspect = F.coalesce(text.rlike(CANDIDATE_TEXT), F.lit(False))
    rows = documents.filter(suspect).select(
        F.struct("*").alias("document"), F.col(f"`{id_col}`").alias("own_id"),
        F.xxhash64(text).alias("own_key"))
    joined = rows.join(secrets, F.col("own_id").eqNullSafe(F.col("id"))
                       & (F.col("own_key") == F.col("text_key")), "left")
    whole_text = F.col(f"document.`{text_col}`")
    parts = F.split(whole_text, CANDIDATE, -1)
    runs = F.regexp_extract_all(whole_text, F.lit(CANDIDATE), F.lit(0))
    in_place = F.concat(F.get(parts, F.lit(0)), F.array_join(F.transform(runs, lambda run, k: F.concat(
        F.when(F.array_contains("places", k), MASK).otherwise(run), F.get(parts, k + 1))), ""))
    masked = F.aggregate(F.coalesce("values", F.array().cast("array<string>")),
                         F.when(F.col("places").isNull(), whole_text).otherwise(in_place),
                         lambda whole, value: F.replace(whole, value, F.lit(MASK)))
    columns = [masked.alias(c) if c == text_col else F.col(f"document.`{c}`").alias(c)
               for c in documents.columns]
    return documents.filter(~suspect).union(joined.select(columns))
