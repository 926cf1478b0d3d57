"""Toxicity scores from a weighted lexicon that is matched by Aho-Corasick.

Texts are folded first, so that look-alike letters and digits standing for
letters ("1d10t") match the plain spelling.  Terms match at the start of a
word: a term is either a whole word or a stem that toxic words share.  Hits
inside an exception phrase do not count.  The summed weights are normalised
by text length, and one cut on that density, fitted to the labels, turns it
into a score from 0 to 1.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statframe.llm.labelling import is_held_out, labelled_rows
from statframe.sources.tables import read_table

# Cyrillic and Greek letters that look like a Latin one, and the Latin letters in the same order.
LOOKALIKES = ("аеорсухкмтвнѕіјԁɡһӏαορυνικτε", "aeopcyxkmtbhsljdghlaopuvlkte")
# Digits used in place of letters, and those letters.  As 1 stands for i and for l, all three are
# one letter.
DIGITS = ("013457i", "oleastl")
# Common insults, known before any label is seen, and the weight of each.
SEED_WORDS = ("bastard", "clown", "creep", "disgusting", "dumb", "filth", "idiot", "jerk", "loser",
              "moron", "pathetic", "scum", "stupid", "trash", "vermin", "worthless")
SEED_WEIGHT = 4.0
# Phrases with a harmless use of a term.
EXCEPTION_PHRASES = ("trash can", "trash bin", "clown fish", "class clown")

# Labelled rows that a lexicon is learned from at most (a hash-ordered sample).
MAX_LABELLED = 5_000
# Stems are word starts of these lengths that several toxic words share.
STEM_CHARS = (6, 5, 4)
MIN_STEM_WORDS = 3
MIN_TOXIC_TEXTS = 3

_WORD = re.compile(r"\w+")
_FOLDS = str.maketrans(LOOKALIKES[0] + DIGITS[0], LOOKALIKES[1] + DIGITS[1])


def folded_words(text: str | None) -> list[str]:
    """The words of a text in lower case, look-alikes and digits as Latin letters, i as l."""
    text = (text or "").lower()
    if not text.isascii():
        text = unicodedata.normalize("NFC", text)
    return _WORD.findall(text.translate(_FOLDS))


@dataclass
class ToxicLexicon:
    """Weights of whole words and of stems, exception phrases and the fitted cut."""

    words: dict[str, float]
    stems: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTION_PHRASES
    cut: float = 0.25
    _automaton: object = field(default=None, repr=False, compare=False)

    def __getstate__(self):
        return {**self.__dict__, "_automaton": None}

    def _matcher(self) -> ahocorasick.Automaton:
        """All patterns start with a blank, so they match at word starts only."""
        if self._automaton is None:
            def folded(term: str) -> str:
                return " ".join(folded_words(term))

            patterns = {f" {folded(phrase)} ": 0.0 for phrase in self.exceptions}
            patterns |= {f" {folded(word)} ": weight for word, weight in self.words.items()}
            patterns |= {f" {folded(stem)}": weight for stem, weight in self.stems.items()}
            self._automaton = ahocorasick.Automaton()
            for pattern, weight in patterns.items():
                self._automaton.add_word(pattern, (len(pattern), weight))
            self._automaton.make_automaton()
        return self._automaton

    def density(self, text: str | None) -> tuple[float, int]:
        """Length-normalised weight of a text, and the number of words that count.

        The divisor grows with the logarithm of the length: one insult weighs
        less in a long text, but is not drowned by it.
        """
        words = folded_words(text)
        hits: dict[int, float] = {}
        excused: list[tuple[int, int]] = []
        for end, (length, weight) in self._matcher().iter(f" {' '.join(words)} "):
            start = end - length + 1
            if weight:
                hits[start] = max(hits.get(start, 0.0), weight)
            else:
                excused.append((start, end))
        # Both are walked in order of their starts, so long texts cost no more per word.
        counted, excused_to = [], 0
        excused.sort(reverse=True)
        for at in sorted(hits):
            while excused and excused[-1][0] <= at:
                excused_to = max(excused_to, excused.pop()[1])
            if at >= excused_to:
                counted.append(hits[at])
        return sum(counted) / (1 + math.log1p(len(words) / 100)), len(counted)

    def score(self, density: float) -> float:
        """0 without a hit, 0.5 at the fitted cut, towards 1 above it."""
        return density / (density + self.cut)


def learn_lexicon(labelled: Iterable[tuple[str | None, int]]) -> ToxicLexicon:
    """Learn words, stems, their weights and the cut from (text, toxic) pairs.

    A term's weight is the logarithm of how much likelier it is in toxic texts.
    Without both toxic and harmless texts only the seed words count.
    """
    labelled = [(text, label == 1, set(folded_words(text))) for text, label in labelled]
    toxic_texts = _without_copies([words for _, label, words in labelled if label])
    clean_texts = [words for _, label, words in labelled if not label]
    if not toxic_texts or not clean_texts:
        return ToxicLexicon(dict.fromkeys(SEED_WORDS, SEED_WEIGHT), {})
    toxic = Counter(term for words in toxic_texts for term in words | _stems(words))
    toxic = {term: n for term, n in toxic.items() if n >= MIN_TOXIC_TEXTS}
    clean = Counter(term for words in clean_texts for term in (words | _stems(words)) & toxic.keys())
    base = len(toxic_texts) / (len(toxic_texts) + len(clean_texts))
    telling = {term: math.log((n / len(toxic_texts)) / ((clean[term] + 0.5) / len(clean_texts)))
               for term, n in toxic.items()
               if _surprise(n, n + clean[term], base) > math.log(20 * len(toxic))}
    vocabulary = set().union(*toxic_texts)
    sharing = Counter(stem[1:] for word in vocabulary for stem in _stems({word}))
    stems: dict[str, float] = {}
    # From short to long: a longer stem replaces the one it makes up nearly whole.
    for term in sorted((t for t in telling if t[0] == "^"), key=lambda t: (len(t), t)):
        shorter = next((s for s in stems if term[1:].startswith(s)), None)
        if sharing[term[1:]] < MIN_STEM_WORDS or (
                shorter and toxic[term] < 0.95 * toxic["^" + shorter]):
            continue
        stems.pop(shorter, None)
        stems[term[1:]] = telling[term]
    words = {term: weight for term, weight in telling.items()
             if term[0] != "^" and not any(s[1:] in stems for s in _stems({term}))}
    # A seed word that harmless texts use as often as toxic ones is left out.
    seeds = folded_words(" ".join(SEED_WORDS))
    common = Counter(word for words_ in clean_texts for word in words_ & set(seeds))
    words = {w: SEED_WEIGHT for w in seeds
             if common[w] / len(clean_texts) <= toxic.get(w, 0) / len(toxic_texts)} | words
    lexicon = ToxicLexicon(words, stems)
    lexicon.cut = _best_cut([(lexicon.density(text)[0], label) for text, label, _ in labelled])
    return lexicon


def _stems(words: set[str]) -> set[str]:
    """Word starts, marked with a caret that no word holds."""
    return {"^" + word[:n] for word in words for n in STEM_CHARS if len(word) >= n}


def _surprise(toxic: int, total: int, base: float) -> float:
    """How unlikely (negative log, by Chernoff's bound) so many toxic texts are by chance."""
    share = toxic / total
    if share <= base:
        return 0.0
    clean = (1 - share) * math.log((1 - share) / (1 - base)) if share < 1 else 0.0
    return total * (share * math.log(share / base) + clean)


def _without_copies(texts: list[set[str]]) -> list[set[str]]:
    """One text of each group of near copies, which share most of their longest words."""
    seen: dict[str, int] = {}
    kept = []
    for words in texts:
        longest = sorted(words, key=lambda w: (-len(w), w))[:8]
        shared = Counter(seen[w] for w in longest if w in seen)
        if not shared or max(shared.values()) < 3:
            seen.update(dict.fromkeys(longest, len(kept)))
            kept.append(words)
    return kept


def _best_cut(points: list[tuple[float, bool]]) -> float:
    """The density that separates the labels with the fewest errors, set mid-gap."""
    hits = sorted((density, label) for density, label in points if density > 0)
    if not hits:
        return 0.25
    errors = least = sum(not label for _, label in hits)
    cut = hits[0][0] / 2
    for (density, label), (above, _) in zip(hits, hits[1:]):
        errors += 1 if label else -1
        if errors < least and above > density:
            least, cut = errors, math.sqrt(density * above)
    return cut


def score_toxicity(documents: DataFrame, lexicon: ToxicLexicon, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Score every whole text: id, score, n_hits.

    One row per input row, repeated rows included.  Null and empty texts score
    0 with no hits; an empty table gives an empty result.
    """
    id_type = documents.schema[id_col].dataType.simpleString()

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [lexicon.density(text) for text in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "score": [lexicon.score(d) for d, _ in found],
                                "n_hits": [n for _, n in found]})

    rows = documents.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    return rows.mapInPandas(score, f"id {id_type}, score double, n_hits long").withColumnRenamed(
        "id", id_col)


def document_toxicity(spark, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a lexicon learned from the labelled ones."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    sample = labelled_rows(documents, labels, "toxic", MAX_LABELLED).select("text", "label")
    lexicon = learn_lexicon(tuple(row) for row in sample.toLocalIterator())
    return score_toxicity(documents, lexicon).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "n_hits")
