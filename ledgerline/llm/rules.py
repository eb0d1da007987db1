"""Text statistics and quality rules learned from labelled documents, all in Spark expressions.

The rules are a decision list: conjunctions of thresholds on a document's
statistics, found one after the other by sequential covering. A rule grows by
the threshold that best separates bad from good labelled documents, is pruned
on labelled documents held back for that, and must reject hardly any good ones
there. What it covers is set aside before the next rule is sought. Spark counts
labelled documents by binned statistic; only these counts reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import read, stored

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\f\r"


def _count_chars(text: Column, chars: str) -> Column:
    """How many characters of a text are one of some ASCII characters; far faster than ``translate``."""
    without = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), chars, text)
    return F.octet_length(text) - F.octet_length(without)


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id and long statistics of the whole text; a null text counts as empty.

    ``n_repeat_words`` counts the words that lie in a window of three words which
    the text holds more than once; ``n_dup_lines`` the lines with a word that equal an earlier line.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    hashed = docs.select(
        "doc_id", F.transform(words, lambda w: F.xxhash64(w)).alias("words"), lines.alias("lines"),
        (F.length(text) - _count_chars(text, SPACES)).alias("word_chars"), _count_chars(text, SYMBOLS).alias("n_symbols"),
        _count_chars(text, "!?").alias("n_exclaims"))
    windows = F.when(F.size("words") >= 3, F.transform(
        F.slice("words", F.lit(1), F.size("words") - 2),
        lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))))
    # Only texts that repeat a window need their windows sorted.
    counted = hashed.withColumn("windows", windows).withColumn("sorted", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))))
    repeated = F.filter("sorted", lambda p, k: (p["w"] == F.get("sorted", k + 1)["w"])
                        | ((k > 0) & (p["w"] == F.get("sorted", k - 1)["w"])))
    placed = counted.withColumn("at", F.sort_array(F.transform(repeated, lambda p: p["i"])))
    covered = F.transform("at", lambda p, k: F.least(F.lit(3), F.coalesce(F.get("at", k + 1) - p, F.lit(3))))
    return placed.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.col("word_chars").cast("long"),
        F.col("n_symbols").cast("long"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.col("n_exclaims").cast("long"), F.size("lines").cast("long").alias("n_lines"))


def statistic_ratios() -> dict[str, Column]:
    """The values that rules set thresholds on."""
    per = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return {
        "words": F.col("n_words").cast("double"), "chars_per_word": per("word_chars", "n_words"),
        "symbols_per_char": per("n_symbols", "word_chars"), "dup_line_share": per("n_dup_lines", "n_lines"),
        "repeat_share": per("n_repeat_words", "n_words"),
        "exclaims_per_word": per("n_exclaims", "n_words"),
    }


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool  # whether values above the threshold are meant, or those up to it
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def holds(rule: Rule) -> Column:
    return reduce(Column.__and__, [c.column() for c in rule], F.lit(True))


def _cuts_below(value: Column, cuts: list[float]) -> Column:
    return F.size(F.filter(F.array([F.lit(c) for c in cuts]), lambda c: c < value))


def _grow(rows: DataFrame, cuts: dict[str, list[float]], max_conditions: int) -> Rule:
    """Add the threshold of the highest information gain until no good row is left or none gains."""
    rule: Rule = ()
    while len(rule) < max_conditions:
        binned = F.array([
            F.struct(F.lit(f).alias("feature"), _cuts_below(F.col(f), cuts[f]).alias("bin"))
            for f in cuts if cuts[f]])
        counts = (rows.where(holds(rule)).select("bad", F.explode(binned).alias("b"))
                  .groupBy("b.feature", "b.bin").agg(F.sum(F.col("bad").cast("long")), F.count(F.lit(1))).collect())
        by = {f: [(b, bad, n - bad) for g, b, bad, n in counts if g == f] for f in cuts}
        bad = sum(x[1] for x in next((v for v in by.values() if v), []))
        good = sum(x[2] for x in next((v for v in by.values() if v), []))
        if not bad or not good:
            break
        best: tuple[float, Condition | None] = (0.0, None)
        for feature, bins in sorted(by.items()):
            for k, cut in enumerate(cuts[feature]):
                for above in (True, False):
                    inside = [x for x in bins if (x[0] > k) == above]
                    p, n = sum(x[1] for x in inside), sum(x[2] for x in inside)
                    if p:
                        gain = p * (math.log(p / (p + n)) - math.log(bad / (bad + good)))
                        if gain > best[0] + 1e-9:
                            best = gain, Condition(feature, above, cut)
        if best[1] is None or best[1] in rule:
            break
        rule += (best[1],)
    return rule


def learn_rules(examples: DataFrame, max_rules: int = 8, max_conditions: int = 4, min_precision: float = 0.99,
                min_bad: int = 3) -> list[Rule]:
    """Rules that hold for bad rows of ``examples`` (bad boolean, pruning boolean, and the statistic ratios).

    Rows marked ``pruning`` only serve to shorten and judge rules. A rule is taken if at
    least ``min_precision`` of what it covers there is bad, ``min_bad`` rows or more.
    Without bad or good rows there are no rules.
    """
    names = list(statistic_ratios())
    shares = [k / 32 for k in range(1, 32)]
    found = examples.agg(*[F.percentile_approx(F.when(F.col("bad") == bad, F.col(f)), shares, 10_000).alias(f"{f}_{bad}")
                           for f in names for bad in (True, False)]).first()
    cuts = {f: sorted({c for bad in (True, False) for c in found[f"{f}_{bad}"] or []}) for f in names}
    rules: list[Rule] = []
    left = examples
    while len(rules) < max_rules and any(cuts.values()):
        rule = _grow(left.where(~F.col("pruning")), cuts, max_conditions)
        if not rule:
            break
        prefixes = [rule[:k] for k in range(1, len(rule) + 1)]
        sums = left.where("pruning").agg(*[F.sum((holds(r) & (F.col("bad") == bad)).cast("long"))
                                           for r in prefixes for bad in (True, False)]).first()
        judged = [(sums[2 * k] or 0, sums[2 * k + 1] or 0, r) for k, r in enumerate(prefixes)]
        fit = [(p - n, -len(r), r) for p, n, r in judged if p >= min_bad and p >= min_precision * (p + n)]
        if not fit:
            break
        rules.append(max(fit, key=lambda x: x[:2])[2])
        left = left.where(~holds(rules[-1]))
    return rules


def verdict(rules: list[Rule]) -> Column:
    """True for rows that no rule rejects, as one conditional expression in the order of the rules."""
    if not rules:
        return F.lit(True)
    chain = F.when(holds(rules[0]), F.lit(False))
    for rule in rules[1:]:
        chain = chain.when(holds(rule), F.lit(False))
    return chain.otherwise(F.lit(True))


def labelled_statistics(statistics: DataFrame, labels: DataFrame) -> DataFrame:
    """Examples for ``learn_rules``: documents labelled as of low quality are bad, a third is kept for pruning.

    Labels without id or quality are ignored; of several labels for a document the lowest counts.
    """
    grades = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    joined = statistics.join(grades, "doc_id")
    return joined.select((F.col("quality") < 1).alias("bad"), (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("pruning"),
                         *[c.alias(n) for n, c in statistic_ratios().items()])


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict for every row of ``docs`` (doc_id, text), repeated rows included.

    Texts of under 50 words, or with over half of their words in repeated windows,
    fail before any rule is asked. Empty tables and labels of one kind are fine.
    """
    statistics = stored(text_statistics(docs))
    rules = learn_rules(stored(labelled_statistics(statistics, labels)))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = statistics.withColumns(statistic_ratios() | {"base_failed": failed})
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & verdict(rules)).alias("kept"))


def run_judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality verdict on every document, with rules learned from the labelled ones."""
    return judge_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
