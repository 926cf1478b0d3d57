"""Small document tables for the tests of the corpus operators."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, id string"


def table(spark, rows):
    """Documents from (doc_id, text) or (doc_id, text, lang, source), with clashing extra columns."""
    full = [(*row, *(None, None)[len(row) - 2:]) if len(row) < 4 else row for row in rows]
    return spark.createDataFrame(
        [(i, t, lang, source, len(t or ""), 0.5, "x") for i, t, lang, source in full], SCHEMA)


def prose(seed: int, n_words: int) -> str:
    """Invented words that differ from text to text."""
    return " ".join(f"w{(seed * 7919 + k * 104729) % 1_000_003}" for k in range(n_words))
