"""How often to repeat each document so that sources and domains reach target shares of all tokens.

A text belongs to each domain to a degree: a naive Bayes classifier, whose
tables are counted from labelled documents, gives the posteriors. Its source is known. The rates of
documents are the nonnegative solution of a least squares problem, that the
expected tokens of each domain and of each source equal their targets, found by projected gradient
steps. Documents of one source with the same posteriors have the same rate, so their tokens are added up
once and every step is one aggregation over these sums; only a few numbers for each source come back. All work on rows is done by Spark expressions.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import read, stored

SPACE = r"[\x20\x09-\x0D]+"


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), SPACE), lambda w: w != "")


def marker_table(docs: DataFrame, domain: str, per_domain: int = 12,
                 max_labelled: int = 20_000) -> tuple[list[str], dict[str, tuple[float, list[float]]]]:
    """Words that tell domains apart; for each domain the log prior and each word's log odds to occur in a text.

    ``docs`` are labelled by their column ``domain``. About ``max_labelled`` of them,
    chosen by a hash of the text, are counted. The log prior includes that no word occurs.
    """
    known = docs.where(F.col(domain).isNotNull() & F.col("text").isNotNull())
    part_of = min(1.0, max_labelled / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("text", F.lit(11)), F.lit(1_000_000)) < int(part_of * 1_000_000))
    part = stored(chosen.select(F.col(domain).cast("string").alias("domain"), F.array_distinct(_words(F.col("text"))).alias("words")))
    sizes = dict(sorted((r[0], r[1]) for r in part.groupBy("domain").count().collect()))
    total = sum(sizes.values())
    counts = part.select("domain", F.explode("words").alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(F.col("domain") == d).alias(f"n{k}") for k, d in enumerate(sizes)])
    counts = stored(counts.where((F.col("n") > 1) & (F.length("word") < 24)))
    found = {}
    for k, size in enumerate(sizes.values()):
        lift = F.col(f"n{k}") / size - (F.col("n") - F.col(f"n{k}")) / max(total - size, 1)
        found |= {r.word: r for r in counts.orderBy(lift.desc(), "word").limit(per_domain).collect()}
    markers, table = sorted(found), {}
    for k, (d, size) in enumerate(sizes.items()):
        p = [(found[w][f"n{k}"] + 0.5) / (size + 1) for w in markers]
        table[d] = math.log(size / total) + sum(math.log(1 - x) for x in p), [math.log(x / (1 - x)) for x in p]
    return markers, table


def with_posteriors(docs: DataFrame, markers: list[str], table: dict[str, tuple[float, list[float]]]) -> DataFrame:
    """Add ``domains``, one probability per domain of ``table`` in its order, to four places; a text without words gets one too."""
    own = F.split(F.lower(F.coalesce("text", F.lit(""))), SPACE)
    seen = docs.withColumn("_seen", F.array_intersect(own, F.array([F.lit(w) for w in markers]).cast("array<string>")))
    scores = F.array([sum((F.when(F.array_contains("_seen", w), x).otherwise(0.0) for w, x in zip(markers, odds)), F.lit(prior))
                      for prior, odds in table.values()])
    # Scores are relative to the best one before they are exponentiated.
    likely = seen.withColumn("_score", scores).withColumn("_best", F.array_max("_score")).withColumn(
        "_likely", F.transform("_score", lambda x: F.exp(x - F.col("_best"))))
    whole = likely.withColumn("_sum", F.aggregate("_likely", F.lit(0.0), lambda a, b: a + b))
    return whole.withColumn("domains", F.transform("_likely", lambda x: F.round(x / F.col("_sum"), 4))).drop(
        "_seen", "_score", "_best", "_likely", "_sum")


def rate(steps: list[list[list[float]]], low: float, high: float) -> Column:
    """The rate after projected gradient steps from 1, each given as its change of rate for each domain and for each source.

    It is for rows with ``domains`` (posteriors) and ``_place``, the place of the source among all.
    """
    if not steps:
        return F.lit(1.0)
    path = F.from_json(F.lit(json.dumps(steps)), "array<array<array<double>>>")
    change = lambda step: sum((step[0][d] * F.col("domains")[d] for d in range(len(steps[0][0]))), F.get(step[1], F.col("_place")))
    return F.aggregate(path, F.lit(1.0), lambda r, step: F.greatest(F.lit(low), F.least(F.lit(high), r + change(step))))


def token_sums(weighted: DataFrame, factor: Column, sizes: tuple[int, int], power: int = 1) -> list[list[float]]:
    """Tokens times ``factor`` of each domain, by its posterior to ``power``, and of each source."""
    tokens = F.col("_counted")
    rows = weighted.withColumn("_counted", F.col("tokens") * factor).groupBy("_place").agg(
        F.sum(tokens), *[F.sum(tokens * F.pow(F.col("domains")[d], F.lit(power))) for d in range(sizes[0])]).collect()
    by_source = {r[0]: float(r[1] or 0) for r in rows}
    return [[math.fsum(r[d + 2] or 0.0 for r in rows) for d in range(sizes[0])], [by_source.get(k, 0.0) for k in range(sizes[1])]]


def fit_steps(weighted: DataFrame, targets: list[list[float]], low: float, high: float, max_steps: int = 40,
              tolerance: float = 1e-3) -> list[list[list[float]]]:
    """Projected gradient steps that bring expected tokens of each domain and of each source to ``targets``.

    ``weighted`` has ``tokens``, ``domains`` (posteriors) and ``_place``. The gradient of a rate is scaled by
    the document's tokens, and the share of each domain and source in it by the tokens that answer to it; as both
    change the same rates, each goes half of the way. Steps end when every target is met, or when bounds on the
    rates keep the squared error from falling by a twentieth.
    """
    steps: list[list[list[float]]] = []
    error = math.inf
    sizes = len(targets[0]), len(targets[1])
    answer = token_sums(weighted, F.lit(1.0), sizes, 2)
    while len(steps) < max_steps:
        now = token_sums(weighted, rate(steps, low, high), sizes)
        missing = [[t - a for t, a in zip(*pair)] for pair in zip(targets, now)]
        before, error = error, sum(m * m for part in missing for m in part)
        if error > 0.95 * before or all(abs(m) <= tolerance * max(t, 1.0) for pair in zip(missing, targets) for m, t in zip(*pair)):
            break
        steps.append([[m / max(2 * a, 1.0) for m, a in zip(*pair)] for pair in zip(missing, answer)])
    return steps


def target_tokens(names: list[list[str]], held: list[list[float]], weights: list[dict[str, float] | None], flatten: float,
                  low: float) -> list[list[float]]:
    """Wanted tokens of each domain and of each source: the least at which none of either has to shrink."""
    wanted = [[w.get(n, 0.0) if w else h ** flatten if h else 0.0 for n, h in zip(*pair)] for *pair, w in zip(names, held, weights)]
    shares = [[w / (sum(part) or 1.0) for w in part] for part in wanted]
    total = max((low * h / s for pair in zip(held, shares) for h, s in zip(*pair) if s), default=0.0) or sum(held[1])
    return [[s * total for s in part] for part in shares]


def mix_documents(docs: DataFrame, domain: str = "lang", weights: dict[str, float] | None = None, flatten: float = 0.7,
                  low: float = 1.0, high: float = 8.0, source: str = "source",
                  source_weights: dict[str, float] | None = None) -> DataFrame:
    """``docs`` with ``tokens``, ``domains`` (posterior by domain), ``rate`` and ``copies``.

    ``weights`` are the wanted shares of tokens by domain and ``source_weights`` those by source; by default each
    one's share to the power ``flatten``. With ``low`` = 1 no document is lost: the total is the least at which no
    domain or source has to shrink. ``copies`` is the rate rounded up or down by a hash of the row, so that it is right on
    average. A null text has no tokens and rate and copies like others of its posterior and source. Domain labels that are
    null are predicted; rows without source are a source of their own, named by the empty text. Without labels or
    rows every rate is 1. Columns of the same names are replaced.
    """
    markers, table = marker_table(docs, domain)
    if not table:
        return docs.withColumns({"tokens": F.lit(0).cast("long"), "domains": F.lit(None).cast("map<string,double>"),
                                 "rate": F.lit(1.0), "copies": F.lit(1)})
    origin = F.coalesce(F.col(source).cast("string"), F.lit(""))
    names = [list(table), sorted(r[0] for r in docs.select(origin).distinct().collect())]
    keys = [F.array([F.lit(n) for n in part]) for part in names]
    tokens = F.size(F.filter(F.split(F.coalesce("text", F.lit("")), SPACE), lambda w: w != "")).cast("long")
    placed = docs.withColumns({"_place": (F.array_position(keys[1], origin) - 1).cast("int"), "tokens": tokens})
    judged = with_posteriors(placed, markers, table)
    weighted = stored(judged.groupBy("domains", "_place").agg(F.sum("tokens").alias("tokens")))
    held = token_sums(weighted, F.lit(1.0), (len(names[0]), len(names[1])))
    steps = fit_steps(weighted, target_tokens(names, held, [weights, source_weights], flatten, low), low, high)
    chance = F.pmod(F.xxhash64(*[c for c in docs.columns if c not in ("tokens", "domains", "rate", "copies")]), F.lit(1 << 20)) / (1 << 20)
    return (judged.withColumn("rate", rate(steps, low, high))
            .withColumns({"copies": (F.floor("rate") + F.when(chance < F.col("rate") - F.floor("rate"), 1).otherwise(0)).cast("int"),
                          "domains": F.map_from_arrays(keys[0], "domains")}).drop("_place"))


def run_mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repetition rate of every document that evens out sources and languages."""
    docs = read(spark, data_dir, "documents").select("doc_id", "source", "lang", "text")
    return mix_documents(docs).drop("text")


def repeat_by_rate(docs: DataFrame) -> DataFrame:
    """``docs`` with each row repeated as often as ``mix_documents`` says, with the same columns."""
    # The columns that mixing adds must not replace those of the documents.
    own = {c: f"_own_{c}" for c in ("tokens", "domains", "rate", "copies") if c in docs.columns}
    mixed = mix_documents(docs.withColumnsRenamed(own))
    repeated = mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    return repeated.select([F.col(own.get(c, c)).alias(c) for c in docs.columns])
