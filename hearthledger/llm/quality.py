"""Quality rules for documents, applied cheapest and most selective first.

Each rule is a Spark condition that is true for a text worth keeping, over
measures that the rule has computed for itself. A document is rejected by the
first rule it fails, and later rules measure nothing for it. The order follows
each rule's rejections per second on a bounded sample, measuring included, and
changes only the run time, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 2000
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
BLANK = " \t\n\x0b\f\r"


@dataclass(frozen=True)
class Rule:
    """A condition for keeping a text, and the measures it needs."""

    keeps: Column
    needs: tuple[str, ...] = ()


def text_measures(docs: DataFrame, wanted: Sequence[str] = MEASURES) -> DataFrame:
    """Add the ``wanted`` measures to documents with a ``text`` column.

    n_words and word_chars (characters in words); n_symbols (characters of
    ``#*$%&|<>``); n_dup_lines (lines with a word that equal an earlier line);
    n_repeat_words (words inside three-word windows that occur twice or more,
    the first occurrence included). All are 0 for null and blank texts.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.withColumn("_words", F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    docs = docs.withColumn("_lines", F.when(F.contains(text, F.lit("\n")), lines).otherwise(F.array().cast("array<string>")))
    docs = docs.withColumn(
        "_windows",
        F.transform(
            F.slice("_words", F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0))),
            lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)),
        ),
    )
    # Equal windows become neighbours when sorted; most texts have none and skip this.
    several = F.size(F.array_distinct("_windows")) < F.size("_windows")
    docs = docs.withColumn(
        "_sorted", F.when(several, F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    )
    repeated = F.filter("_sorted", lambda w, i: (F.get("_sorted", i - 1)["h"] == w["h"]) | (F.get("_sorted", i + 1)["h"] == w["h"]))
    docs = docs.withColumn("_repeated", F.sort_array(F.transform(repeated, lambda w: w["i"])))
    covered = F.aggregate(
        F.transform("_repeated", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("_repeated", i + 1) - p, F.lit(3)))),
        F.lit(0).cast("long"),
        lambda total, n: total + n,
    )
    measures = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
    }
    # As the output of a generator the measures are computed once, and after the filters before them.
    found = F.struct(*[measures[name].cast("long").alias(name) for name in wanted])
    return docs.select(*[c for c in docs.columns if c not in ("_words", "_lines", "_windows", "_sorted", "_repeated")], F.inline(F.array(found)))


def base_failed() -> Column:
    """Texts that are too short or mostly repetition."""
    return (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)


def base_rules() -> dict[str, Rule]:
    """The two halves of :func:`base_failed` as rules."""
    return {
        "enough words": Rule(F.col("n_words") >= 50, ("n_words",)),
        "little repetition": Rule(F.col("n_repeat_words") * 100 <= F.col("n_words") * 50, ("n_words", "n_repeat_words")),
    }


def default_rules() -> dict[str, Rule]:
    """Conditions that readable prose meets, by name."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    text = F.coalesce("text", F.lit(""))
    start = F.lower(F.substring(F.ltrim(text, F.lit(BLANK)), 1, 9))
    return {
        "few symbols": Rule(F.col("n_symbols") * 10 <= n, ("n_words", "n_symbols")),
        "usual word length": Rule((F.col("word_chars") >= n * 2) & (F.col("word_chars") <= n * 15), ("n_words", "word_chars")),
        "few repeated lines": Rule(F.col("n_dup_lines") * 10 <= F.greatest(F.size(F.split(text, "\n")), F.lit(1)) * 8, ("n_dup_lines",)),
        "no page of markup": Rule(~(start.startswith("<!doctype") | start.startswith("<html") | start.startswith("<?xml"))),
    }


def _passing(docs: DataFrame, rule: Rule) -> DataFrame:
    """Documents that meet a rule, measured for it alone; a null condition counts as failed."""
    measured = text_measures(docs, rule.needs) if rule.needs else docs
    return measured.where(F.coalesce(rule.keeps, F.lit(False))).drop(*rule.needs)


def ordered_rules(docs: DataFrame, rules: dict[str, Rule], rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of the rules by rejections per second on up to ``rows`` documents, highest first."""
    sample = docs.select("text").limit(rows).persist()
    total = sample.count()
    worth = {}
    for name, rule in rules.items():
        began = time.perf_counter()
        rejected = total - _passing(sample, rule).count()
        worth[name] = (rejected + 0.5) / (total + 1) / (time.perf_counter() - began)
    sample.unpersist()
    return sorted(rules, key=lambda name: -worth[name])


def accepted(docs: DataFrame, rules: dict[str, Rule] | None = None) -> DataFrame:
    """Documents that pass every rule (by default also the base ones), with the columns they came with.

    The same documents that :func:`judged` keeps; each rule only measures what
    the rules before it let through.
    """
    rules = rules or base_rules() | default_rules()
    columns = docs.columns
    # Columns that share a measure's name are set aside.
    aside = {c: f"_given_{i}" for i, c in enumerate(columns) if c in MEASURES}
    docs = docs.withColumnsRenamed(aside)
    for name in ordered_rules(docs, rules):
        docs = _passing(docs, rules[name])
    return docs.withColumnsRenamed({v: k for k, v in aside.items()}).select(*columns)


def judged(docs: DataFrame, rules: dict[str, Rule] | None = None) -> DataFrame:
    """Documents with their measures, base_failed, kept and failed_rule.

    ``docs`` has a ``text`` column; its other columns are passed on, except
    those named like a result, which are replaced. Null and blank texts fail
    the base rules. A rule whose condition is null counts as failed. Equal
    texts get equal verdicts; an empty table gives an empty result. Texts of
    any length are measured whole.
    """
    docs = docs.drop(*MEASURES, "base_failed", "kept", "failed_rule")
    rules = rules or default_rules()
    order = ordered_rules(docs, rules)
    # Branches are tried in turn, so a document is rejected by the first rule it fails.
    cascade = reduce(
        lambda rest, name: F.when(~F.coalesce(rules[name].keeps, F.lit(False)), name).otherwise(rest), reversed(order), F.lit(None).cast("string")
    )
    return (
        text_measures(docs)
        .withColumn("base_failed", base_failed())
        .withColumn("failed_rule", F.when(F.col("base_failed"), "base").otherwise(cascade))
        .withColumn("kept", F.col("failed_rule").isNull())
    )
