import numpy as np
from pyspark.sql import functions as F

from statframe.llm.mixing import fit_rates, learn_domains, mix_documents, with_shares
from statframe.llm.staging import staged
from statframe.llm.vector_graph import nearest_vectors
from tests.llm.corpus import table

WORDS = {"en": "the of and with from that", "de": "der und von mit aus dass",
         "fr": "le et avec dans pour que", "es": "el los con para una por"}


def test_mixed_text_belongs_to_both_domains():
    classifier = learn_domains([(w, d) for d, w in WORDS.items() for _ in range(3)], list(WORDS))
    n_words, shares = classifier.shares(f"{WORDS['en']}\n{WORDS['de']}")
    assert n_words == 12 and abs(shares[0] - 0.5) < 0.01 and abs(shares[1] - 0.5) < 0.01
    # Texts that say nothing about their language belong to none.
    assert classifier.shares(None) == (0, [0.0] * 4)
    assert classifier.shares("это совсем другой язык") == (4, [0.0] * 4)


def test_rates_meet_the_targets(spark):
    classifier = learn_domains([(w, d) for d, w in WORDS.items() for _ in range(3)], list(WORDS))
    rows = [(k, f"{WORDS['en']}\n{WORDS['de'] if k % 3 else WORDS['en']}") for k in range(60)]
    rows += [(100 + k, WORDS["fr"]) for k in range(20)] + [(None, WORDS["es"]), (7, None)]
    measured = staged(with_shares(table(spark, rows), classifier), "test-shares")
    rated = measured.withColumn("rate", fit_rates(measured, [0.4, 0.3, 0.2, 0.1]))
    used = np.array(rated.agg(*[F.sum(F.col("rate") * F.col("n_words") * F.col("shares")[k])
                                for k in range(4)]).first())
    assert np.allclose(used / used.sum(), [0.4, 0.3, 0.2, 0.1], atol=2e-3)
    assert rated.agg(F.min("rate")).first()[0] >= 0


def test_rates_equal_a_plain_least_squares_solution(spark):
    rng = np.random.default_rng(3)
    shares, n_words = rng.dirichlet([1, 1, 1], 60), rng.integers(20, 200, 60)
    shares[:3] = 0
    rows = [(k, int(n), s.tolist()) for k, (n, s) in enumerate(zip(n_words, shares))]
    measured = staged(spark.createDataFrame(rows, "id long, n_words long, shares array<double>"),
                      "test-shares")
    targets = np.array([0.4, 0.35, 0.25])
    found = {r.id: r.rate for r in measured.select("id", fit_rates(
        measured, targets.tolist()).alias("rate")).collect()}
    # Of all rates that meet the targets, those that change the fewest words.
    have = n_words @ shares
    root = np.sqrt(n_words)
    change = np.linalg.lstsq((shares * root[:, None]).T, have.sum() * targets - have)[0]
    assert np.allclose([found[k] for k in range(60)], 1 + change / root, atol=5e-3)
    assert found[0] == found[1] == found[2] == 1


def test_texts_of_no_domain_are_not_repeated(spark):
    rows = [(k, f"{WORDS['en']} {WORDS['en']}", "en", "s") for k in range(400)]
    rows += [(1000 + k, f"{WORDS[lang]} {WORDS[lang]}", lang, "s") for k, lang in enumerate(["de", "fr", "es"] * 2)]
    rows += [(2000, None, None, "s"), (2001, "", None, "s"), (2002, "это другой язык", None, "s")]
    counts = {r.doc_id: r["count"] for r in mix_documents(table(spark, rows)).groupBy(
        "doc_id").count().collect()}
    assert len(counts) == len(rows)
    assert counts[2000] == counts[2001] == counts[2002] == 1
    # Of 9,600 words 1,920 are to be German and 1,440 French, in two documents of 12 words each.
    assert abs(counts[1000] - 80) <= 1 and abs(counts[1001] - 60) <= 1


def test_mixing_drops_no_document(spark):
    rows = [(10 * k + j, f"{WORDS[lang]} {WORDS[lang]}", lang, "s")
            for j, (lang, n) in enumerate({"en": 60, "de": 8, "fr": 8, "es": 8}.items())
            for k in range(n)] + [(None, None, None, None)]
    documents = table(spark, rows)
    mixed = mix_documents(documents)
    assert mixed.columns == documents.columns
    counts = {r.lang: r["count"] for r in mixed.groupBy("lang").count().collect()}
    assert counts["en"] == 60 and counts["de"] > 12 and counts[None] >= 1
    assert mixed.select("doc_id").distinct().count() == documents.select("doc_id").distinct().count()


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1200, 16)).astype(np.float32) * rng.uniform(0.5, 2, (1200, 1))
    vectors[50:90] = vectors[50]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] + [1.0] * 15),
           (5060, [None] + [1.0] * 15), (None, [1.0] * 16)]
    frame = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<float>")
    found = nearest_vectors(frame, F.col("vec_id") % 20 == 0, shard_vectors=500).toPandas()
    exact = np.array([r[1] for r in rows], dtype=np.float32).astype(float)
    hits = 0
    for query, group in found.groupby("query_id"):
        score = exact @ exact[query]
        score[query] = -np.inf
        best = np.lexsort((np.arange(1200), -score))[:20]
        group = group.sort_values("rank")
        assert len(group) == 20 and list(group["rank"]) == list(range(1, 21))
        assert np.allclose(group["score"], score[group["vec_id"]], rtol=1e-12)
        hits += len(set(best) & set(group["vec_id"]))
    assert found["query_id"].nunique() == 60 and hits >= 0.9 * 60 * 20


def test_few_vectors_give_all_there_are(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [1.0, 1.0])],
                                  "vec_id long, embedding array<float>")
    rows = nearest_vectors(frame, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r["rank"], r.vec_id, r.score) for r in rows] == [(1, 1, 1.0), (2, 2, 1.0)]
    assert nearest_vectors(frame.limit(0), F.lit(True)).count() == 0
