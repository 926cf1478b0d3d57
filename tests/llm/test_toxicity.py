"""The insults and texts are made up for these tests."""

import math
import time

from statframe.llm.toxicity import ToxicLexicon, folded_words, learn_lexicon, score_toxicity
from tests.llm.corpus import prose, table


def test_folding_undoes_look_alikes_and_digits():
    assert folded_words("1D10T, ѕсum!") == ["ldlot", "scum"]
    assert folded_words("l0ser m0r0n") == ["loser", "moron"]
    assert folded_words(None) == []


def labelled():
    clean = [(prose(k, 80), 0) for k in range(200)]
    toxic = [(f"{prose(500 + k, 40)} {word} {prose(700 + k, 40)}", 1)
             for k in range(60) for word in [("grumbleface", "zortling", "zortlish", "zortloid",
                                              "zortlum")[k % 5]]]
    return clean + toxic


def test_learns_words_and_stems_and_scores_new_texts(spark):
    lexicon = learn_lexicon(labelled())
    assert "grumbleface" in lexicon.words and any("zortling".startswith(s) for s in lexicon.stems)
    rows = score_toxicity(table(spark, [
        (1, prose(1, 300)), (2, prose(2, 300) + " GRUMBLEFACE"), (3, "zortlette " + prose(3, 50)),
        (4, None), (5, ""), (5, ""), (6, "grumblefaces are fine")]), lexicon).collect()
    assert [row.score >= 0.5 for row in sorted(rows, key=lambda r: r.doc_id)] == [
        False, True, True, False, False, False, False]


def test_exception_phrases_excuse_a_hit():
    lexicon = ToxicLexicon({"trash": 4.0}, {})
    assert lexicon.density("the trash can is full") == (0.0, 0)
    assert lexicon.density("you trash")[1] == 1


def test_without_toxic_labels_only_known_insults_count():
    lexicon = learn_lexicon([("fine", 0)])
    assert lexicon.density("an idiot")[0] > 0 and lexicon.density("fine")[0] == 0


def test_digits_in_place_of_letters_score_as_the_plain_spelling():
    lexicon = ToxicLexicon({"idiot": 4.0, "vile": 3.0, "loser": 2.0}, {"stink": 5.0},
                           ("vile fish",))
    for plain, spelled in (("idiot", "1d10t"), ("idiot", "1diot"), ("vile", "v1le"),
                           ("vile", "vi1e"), ("loser", "1oser"), ("stinker", "st1nker")):
        assert lexicon.density(f"you {spelled}") == lexicon.density(f"you {plain}")
        assert lexicon.density(f"you {plain}")[1] == 1
    assert lexicon.density("a v1le f1sh") == (0.0, 0)
    learned = learn_lexicon([*labelled(), ("fine", 0)])
    assert learned.density("1d1ot")[0] == learned.density("idiot")[0] > 0


def test_many_excused_hits_in_a_long_text():
    lexicon = ToxicLexicon({"trash": 4.0}, {})
    start = time.monotonic()
    assert lexicon.density("trash can " * 200_000 + "trash") == (4 / (1 + math.log1p(4000.01)), 1)
    assert time.monotonic() - start < 20
