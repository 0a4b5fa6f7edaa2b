"""Quality filtering by weak supervision, in DataFrame functions only.

Simple rules each vote that a text is good or bad, or abstain.  Nobody knows
the right answers, but rules that agree with the others more often are more
accurate: expectation-maximisation estimates each rule's accuracy from the
votes alone, and a text's posterior probability of being good weighs its votes
by those accuracies.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aircast.llm.storage import staged

#: Words are separated by ASCII white space.
GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8
#: A text fails outright with fewer words, or with a larger percentage of repeated words.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def rules() -> dict[str, tuple[Column, Column]]:
    """Rule name -> (votes good, votes bad); a rule abstains when neither holds."""
    letters, symbols, marks = _share("word_chars", "n_words"), _share("n_symbols", "n_words"), _share("n_symbols", "word_chars")
    repeats, lines, variety = _share("n_repeat_words", "n_words"), _share("n_dup_lines", "n_lines"), _share("n_distinct", "n_words")
    sentences = _share("n_stops", "n_words")
    return {
        "word_length": (letters.between(3, 10), ~letters.between(2, 14)),
        "symbols_per_word": (symbols < 0.05, symbols > 0.25),
        "symbols_per_character": (marks < 0.01, marks > 0.04),
        "repeated_words": (repeats < 0.1, repeats > MAX_REPEAT_PERCENT / 100),
        "repeated_lines": ((lines == 0) & (F.col("n_lines") > 2), (lines > 0.3) & (F.col("n_dup_lines") > 2)),
        "variety": (variety > 0.35, (variety < 0.12) & (F.col("n_words") < 2000)),
        "sentences": (sentences.between(0.02, 0.3), (sentences < 0.004) | (sentences > 0.6)),
    }


def measured(docs: DataFrame, columns: list[str], text_col: str = "text") -> DataFrame:
    """Counts over each whole text, with the named input columns in a struct ``row``.

    ``n_repeat_words`` counts the words inside windows of eight words that
    occur at least twice in the text.  Windows are compared by 64-bit hash.
    A null text has no words.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    step = docs.select(F.struct(*[docs[c] for c in columns]).alias("row"), text.alias("text"))
    step = step.select("row", "text", F.array_remove(F.split("text", GAP), "").alias("words"),
                       F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    n = F.size("words")
    hashes = F.transform("words", lambda w: F.xxhash64(w))
    step = step.select(
        "row", "words", hashes.alias("hashes"), n.cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.octet_length("text") - F.octet_length(F.replace("text", F.lit("."), F.lit("")))).cast("long").alias("n_stops"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"))
    counts = ["n_words", "word_chars", "n_symbols", "n_stops", "n_lines", "n_dup_lines"]
    step = step.select("row", *counts, F.size(F.array_distinct("hashes")).cast("long").alias("n_distinct"), F.col("hashes").alias("runs"))
    # Each pass joins neighbouring runs of words into runs of twice the length: 2, 4, then WINDOW words.
    for half in (1, 2, 4):
        longer = F.transform("runs", lambda run, i: F.shiftleft(run, half).bitwiseXOR(F.get("runs", i + half)))
        step = step.select("row", *counts, "n_distinct", longer.alias("runs"))
    # Runs that reach past the end of the text are null.
    step = step.select("row", *counts, "n_distinct", F.slice("runs", 1, F.greatest(F.size("runs") - (WINDOW - 1), F.lit(0))).alias("windows"))
    # Only texts with a repeated window go on: equal windows end up side by side.
    repeated = F.size(F.array_distinct("windows")) < F.size("windows")
    step = step.select("row", *counts, "n_distinct", F.when(repeated, F.array_sort(
        F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))).alias("sorted"))
    same = lambda e, k: F.coalesce(e["w"] == F.get("sorted", k)["w"], F.lit(False))  # get() is null past either end
    at = F.sort_array(F.transform(F.filter("sorted", lambda e, k: same(e, k - 1) | same(e, k + 1)), lambda e: e["i"]))
    step = step.select("row", *counts, "n_distinct", at.alias("at"))
    covered = F.aggregate("at", F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")), lambda acc, i: F.struct(
        (acc["n"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("n"), i.alias("last")), lambda acc: acc["n"])
    return step.select("row", *counts, "n_distinct", F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def _votes() -> dict[str, Column]:
    return {name: F.when(bad, -1).when(good, 1).otherwise(0) for name, (good, bad) in rules().items()}


def _weights(model: dict[str, tuple[float, float]]) -> dict[str, dict[int, float]]:
    """What each rule's vote adds to the log odds that a text is good; abstaining adds nothing."""
    return {name: {1: math.log(on_good / (1 - on_bad)), 0: 0.0, -1: math.log((1 - on_good) / on_bad)} for name, (on_good, on_bad) in model.items()}


def fit(votes: DataFrame, rounds: int = 25) -> tuple[float, dict[str, dict[int, float]]]:
    """Log odds of a good text, and what each vote of each rule adds to them.

    The texts are counted by vote pattern first.  There are at most
    3 ** rules patterns, whatever the size of the corpus, and the rounds of
    expectation and maximisation run over those counts.  The start says that
    rules seldom accuse a good text and miss most bad ones.
    """
    names = list(rules())
    patterns = [(r[:-1], r[-1]) for r in votes.groupBy(*[f"vote_{n}" for n in names]).agg(F.count("*")).collect()]
    prior, model = 0.0, {n: (0.99, 0.3) for n in names}  # how often a rule is right on good and on bad texts
    for _ in range(rounds):
        weights = _weights(model)
        shares = []
        for pattern, texts in patterns:
            odds = prior + sum(weights[n][v] for n, v in zip(names, pattern))
            good = texts / (1 + math.exp(-odds))
            shares.append((pattern, good, texts - good))
        # Smoothed, so that a rule that never erred keeps finite odds; a vote never speaks against itself.
        prior = math.log((sum(g for _, g, _ in shares) + 1) / (sum(b for _, _, b in shares) + 1))
        for k, name in enumerate(names):
            cast = [(p[k], g, b) for p, g, b in shares if p[k]]
            on_good = (sum(g for v, g, _ in cast if v == 1) + 1) / (sum(g for _, g, _ in cast) + 2)
            on_bad = (sum(b for v, _, b in cast if v == -1) + 1) / (sum(b for _, _, b in cast) + 2)
            model[name] = on_good, max(on_bad, 1 - on_good)
    return prior, _weights(model)


def judged(docs: DataFrame, columns: list[str], text_col: str = "text") -> DataFrame:
    """``row`` (the named input columns), the counts, ``base_failed``, ``quality`` and ``kept``.

    ``quality`` is the posterior probability that the text is good.  A text
    is kept when that is at least one half and it does not fail outright:
    fewer than 20 words (so null and empty texts fail), or over 30 % of its
    words inside repeated windows.  Repeated rows are judged alike and kept; an
    empty table gives an empty result.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    table = staged(measured(docs, columns, text_col), "text-measures", "snappy")
    votes = table.select("*", *[v.alias(f"vote_{n}") for n, v in _votes().items()])
    prior, weights = fit(votes)
    odds = F.lit(prior)
    for name, adds in weights.items():
        odds = odds + F.when(F.col(f"vote_{name}") == 1, adds[1]).when(F.col(f"vote_{name}") == -1, adds[-1]).otherwise(0.0)
    quality = F.lit(1) / (F.lit(1) + F.exp(-odds))
    return votes.select("*", failed.alias("base_failed"), quality.alias("quality")).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))


def good_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that are kept, with their columns unchanged."""
    return judged(docs, docs.columns, text_col).where("kept").select("row.*")
