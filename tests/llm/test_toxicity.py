"""Disguised words and toxicity scores.  All texts are made up; the insults are harmless nonsense words."""

import itertools

import numpy as np
import pytest

from adpulse.llm.disguises import JOINED, LOOKALIKES, SHORTENED, SWAPPED, Restorer, character_model
from adpulse.llm.toxicity import ToxicityModel

PLAIN = "the flimbert went to market with a grotzel and bought some bread for the evening meal"


@pytest.fixture(scope="module")
def restorer(spark):
    rows = [(n, f"{PLAIN} on day {n}") for n in range(300)]
    return Restorer(character_model(spark.createDataFrame(rows, "doc_id long, text string")))


@pytest.mark.parametrize("written, meant", [
    ("fl1mbert", "flimbert"), ("gr0tz3l!", "grotzel!"), ("f l i m b e r t", "flimbert"), ("g.r.o.t.z.e.l", "grotzel"),
    ("The GRROOOTZEL", "the grrotzel"), ("m@rket $ome", "market some"), ("&&&bread%%%", " bread "),
    ("2024 100% 3.50", "2024 100% 3.50"), ("", ""), (PLAIN, PLAIN)])
def test_restores_what_was_meant(restorer, written, meant):
    assert restorer.text(written) == meant


@pytest.mark.parametrize("written", ["fl1m8ert", "9r0t", "brrread", "b r 3 a d"])
def test_the_search_finds_the_cheapest_reading(restorer, written):
    """Compare with the cost of every single reading."""
    spread, choices = " " in written, []
    for i, c in enumerate(written):
        own = [(c, 0.0), *((x, SWAPPED) for x in LOOKALIKES.get(c, ""))]
        if spread and i % 2:
            own = [(" ", 0.0), ("", JOINED)]
        elif i and written[i - 1] == c and (written[i + 1:i + 2] == c or written[max(0, i - 2):i] == c + c):
            own.append(("", SHORTENED))
        choices.append(own)

    def cost(reading):
        text = "   " + "".join(letter for letter, _ in reading) + " "
        return sum(change for _, change in reading) + sum(restorer._cost(text[i - 3:i], text[i]) for i in range(3, len(text)))

    best = min(itertools.product(*choices), key=cost)
    assert restorer.token(written) == "".join(letter for letter, _ in best)


def test_long_tokens_end(restorer):
    assert len(restorer.text("a1" * 20_000)) == 40_000


def test_held_out_texts_are_told_apart(spark):
    rng = np.random.default_rng(4)
    words, bad = PLAIN.split(), ["snorfle", "blargnut"]

    def text(toxic, disguise=False):
        own = list(rng.choice(words, 60))
        if toxic:
            own.insert(30, rng.choice(bad) + rng.choice(["", "s", "ish"]))
        return " ".join(own).replace("o", "0").replace("a", "4") if disguise else " ".join(own)

    rows = [(n, text(n % 5 == 0), n % 5 == 0) for n in range(1500)]
    labelled = spark.createDataFrame([(i, t, int(toxic)) for i, t, toxic in rows] + [(None, None, None), (1, "", None)], "doc_id long, text string, toxic int")
    model = ToxicityModel(labelled, labelled)
    new = [(text(n % 2 == 1, n % 4 > 1), n % 2 == 1) for n in range(200)] + [(None, False), ("", False), (text(True) + f" {PLAIN}" * 3000, True)]
    scores = spark.createDataFrame(new, "text string, bad boolean").select("bad", model.score("text").alias("score")).collect()
    assert len(scores) == 203 and all((r.score >= 0.5) == r.bad and 0 <= r.score <= 1 for r in scores)


def test_without_labels_nothing_is_toxic(spark):
    empty = spark.createDataFrame([], "text string, toxic int")
    texts = spark.createDataFrame([("some text",), (None,)], "text string")
    assert [r.score for r in texts.select(ToxicityModel(empty, empty).score("text").alias("score")).collect()] == [0.0, 0.0]
    one_kind = spark.createDataFrame([("some text", 1)], "text string, toxic int")
    assert [r.score for r in texts.select(ToxicityModel(texts, one_kind).score("text").alias("score")).collect()] == [1.0, 1.0]
