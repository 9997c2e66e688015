"""Quality rules under weak supervision.

Each rule looks at one property of a text and votes "good", votes "bad" or
abstains. No rule is trusted outright: expectation-maximisation over the votes
of the whole corpus estimates how often each rule is right about good and about
bad documents, and a document is judged by its posterior probability of being
good. Everything is DataFrame functions; the estimation steps aggregate a table
of distinct vote patterns, which has at most 3 ** (number of rules) rows for a
corpus of any size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.llm.frames import free_name, let
from martloom.session import cut_lineage

WORD = r"([^\x20\x09-\x0D]+)"
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
PLAIN = r"^\p{P}?[\p{L}\p{N}'’-]+\p{P}{0,2}$"
WINDOW = 8
# Frequent function words of English, French, German and Spanish: running prose is full of them, lists and junk are not.
FUNCTION_WORDS = (
    "the of and to in is that it for was on are as with be by this have from or an at not "
    "le la les de des du et un une est que qui dans pour sur pas au avec "
    "der die das und den dem ein eine ist nicht zu von mit auf für im sich "
    "el los las y en del se por con para su al lo como"
).split()


def _count_of(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def _repeated_words(words: Column) -> Column:
    """Words inside 8-word windows that occur at least twice in the text, the first occurrence included."""
    starts = F.when(F.size(words) >= WINDOW, F.sequence(F.lit(1), F.size(words) - (WINDOW - 1))).otherwise(
        F.array().cast("array<int>")
    )
    windows = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, WINDOW)))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(
            placed,
            lambda p: F.filter(
                p,
                lambda x, j: F.coalesce(x["h"] == F.get(p, j - 1)["h"], F.lit(False))
                | F.coalesce(x["h"] == F.get(p, j + 1)["h"], F.lit(False)),
            ),
        )
        return F.aggregate(
            F.sort_array(F.transform(twice, lambda x: x["i"])),
            F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("n")),
            lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n")),
            lambda a: a["n"],
        )

    return let(
        windows,
        lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(covered(h)),
    )


def text_facts(text: Column) -> Column:
    """Counts that the rules look at, as one struct; a NULL text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, SPACES, "") != "")
    return let(
        F.regexp_extract_all(text, F.lit(WORD), 1),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
            _count_of(text, SYMBOLS).alias("n_symbols"),
            let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
            _repeated_words(words).alias("n_repeat_words"),
            F.size(F.array_distinct(words)).cast("long").alias("n_distinct_words"),
            F.size(F.filter(words, lambda w, i: w == F.get(words, i - 1))).cast("long").alias("n_stutters"),
            F.size(F.filter(words, lambda w: w.isin(FUNCTION_WORDS))).cast("long").alias("n_function_words"),
            F.size(F.filter(words, lambda w: ~w.rlike(PLAIN))).cast("long").alias("n_odd_words"),
            (F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}+", ""))).cast("long").alias("n_capitals"),
            _count_of(text, "!?").alias("n_shouts"),
        ),
    )


def base_failed(facts: Column) -> Column:
    """Too short to judge, or mostly repetition: rejected whatever the rules say."""
    return (facts["n_words"] < 20) | (facts["n_repeat_words"] * 100 > facts["n_words"] * 30)


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def votes(facts: Column) -> dict[str, Column]:
    """Per rule 1 (good), -1 (bad) or 0 (abstains). Ratios are per word, so long and short texts compare."""
    n = F.greatest(facts["n_words"], F.lit(1))
    letters = F.greatest(facts["word_chars"], F.lit(1))
    return {
        "symbols": _vote(facts["n_symbols"] / n <= 0.02, facts["n_symbols"] / n > 0.1),
        "capitals": _vote(facts["n_capitals"] / letters <= 0.1, facts["n_capitals"] / letters > 0.25),
        "shouting": _vote(facts["n_shouts"] / n <= 0.05, facts["n_shouts"] / n > 0.2),
        "word_length": _vote((letters / n).between(3, 9), ~(letters / n).between(2, 14)),
        "repetition": _vote(facts["n_repeat_words"] / n <= 0.05, facts["n_repeat_words"] / n > 0.2),
        "same_lines": _vote(facts["n_dup_lines"] == 0, facts["n_dup_lines"] / n > 0.02),
        "prose": _vote(facts["n_function_words"] / n >= 0.1, facts["n_function_words"] / n < 0.05),
        "plain_words": _vote(facts["n_odd_words"] / n <= 0.05, facts["n_odd_words"] / n > 0.2),
        "stutter": _vote(facts["n_stutters"] / n <= 0.05, facts["n_stutters"] / n > 0.2),
        "variety": _vote(facts["n_distinct_words"] / F.sqrt(n) >= 3, facts["n_distinct_words"] / F.sqrt(n) < 1.5),
    }


@dataclass(frozen=True)
class Trust:
    """How often a rule that votes is right, about good and about bad documents."""

    on_good: float = 0.95
    on_bad: float = 0.4


def _posterior(ballot: Mapping[str, Column], trust: Mapping[str, Trust], share: float) -> Column:
    """Probability of "good" given the votes, which are taken as independent within each class."""
    odds = F.lit(math.log(share / (1 - share)))
    for rule, t in trust.items():
        odds += F.when(ballot[rule] == 1, math.log(t.on_good / (1 - t.on_bad)))\
            .when(ballot[rule] == -1, math.log((1 - t.on_good) / t.on_bad)).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def learn_trust(patterns: DataFrame, rules: list[str], steps: int = 12, weight: float = 5.0) -> tuple[dict[str, Trust], float]:
    """Expectation-maximisation over a table of vote patterns with their counts ``n``.

    ``weight`` made-up votes at the starting values keep an estimate sensible
    for a rule that hardly ever votes and for very small corpora.
    """
    trust, share, start = {r: Trust() for r in rules}, 0.8, Trust()
    for _ in range(steps):
        good = F.col("n") * F.col("p")
        bad = F.col("n") * (1 - F.col("p"))
        sums = [F.sum(good).alias("good"), F.sum("n").alias("all")]
        for r in rules:
            sums += [
                F.sum(F.when(F.col(r) == 1, good)).alias(f"{r}_good_right"),
                F.sum(F.when(F.col(r) != 0, good)).alias(f"{r}_good"),
                F.sum(F.when(F.col(r) == -1, bad)).alias(f"{r}_bad_right"),
                F.sum(F.when(F.col(r) != 0, bad)).alias(f"{r}_bad"),
            ]
        s = patterns.withColumn("p", _posterior({r: F.col(r) for r in rules}, trust, share)).agg(*sums).first().asDict()
        s = {k: v or 0.0 for k, v in s.items()}
        before = trust
        trust = {
            r: Trust(
                min(0.995, (s[f"{r}_good_right"] + weight * start.on_good) / (s[f"{r}_good"] + weight)),
                min(0.995, (s[f"{r}_bad_right"] + weight * start.on_bad) / (s[f"{r}_bad"] + weight)),
            )
            for r in rules
        }
        share = (s["good"] + weight * 0.8) / (s["all"] + weight)
        if all(abs(trust[r].on_good - before[r].on_good) + abs(trust[r].on_bad - before[r].on_bad) < 1e-4 for r in rules):
            break
    return trust, share


def judge(docs: DataFrame, text: str = "text", keep_text: bool = True, name: str = "quality") -> DataFrame:
    """``docs`` with a struct of facts, ``base_failed``, ``probability`` and ``kept``.

    The struct is called ``name``, with underscores in front if ``docs`` has such
    a column. ``keep_text=False`` leaves the text out of the result. Rows are
    neither merged nor dropped; equal texts get equal verdicts; NULL and empty
    texts fail the base rule. The rules read the texts once: the facts are
    written to the shared folder and both the estimation and the verdicts read
    them from there.
    """
    name = free_name(docs, name)
    measured = docs.withColumn(name, text_facts(F.col(text)))
    measured = cut_lineage(measured if keep_text else measured.drop(text))
    ballot = votes(F.col(name))
    patterns = cut_lineage(
        measured.where(~base_failed(F.col(name))).groupBy(*(v.alias(r) for r, v in ballot.items()))
        .agg(F.count("*").alias("n")).coalesce(1)
    )
    trust, share = learn_trust(patterns, list(ballot))
    failed, p = base_failed(F.col(name)), _posterior(ballot, trust, share)
    return measured.withColumn(
        name,
        F.struct(
            F.col(f"{name}.*"), failed.alias("base_failed"), p.alias("probability"), (~failed & (p >= 0.5)).alias("kept")
        ),
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents whose posterior quality probability is at least one half, with their own columns."""
    name = free_name(docs, "quality")
    return judge(docs).where(F.col(name)["kept"]).select(*(F.col(f"`{c}`") for c in docs.columns))
