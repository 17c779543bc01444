"""Quality rules for texts, with cutoffs that keep the share of good texts they reject under a limit."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martcraft.llm.scratch import Scratch

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

# Each rule's measure, and the cutoffs that it may take; a text above its cutoff fails.
RULES = {
    "symbols_per_word": [0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 0.8],
    "repeated_lines": [0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.7],
    "repeated_words": [0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4],
    "word_length": [7.0, 8.0, 9.0, 10.0, 12.0, 15.0, 20.0],
}


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _place_bits(n: Column) -> Column:
    """A number with as many low bits set as the places of ``n`` words need."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.ceil(F.log2(n + 1)).cast("int")) - 1


def _windows(words: Column, n: Column) -> Column:
    """The 3-word windows as sorted 64-bit numbers: a hash, with the place in the lowest bits.

    Equal windows are neighbours in this order.
    """
    low = _place_bits(n)
    return F.sort_array(F.transform(
        F.sequence(F.lit(1), F.greatest(n - 2, F.lit(1))),
        lambda i: F.xxhash64(F.get(words, i - 1), F.get(words, i), F.get(words, i + 1)).bitwiseAND(F.bitwise_not(low))
        .bitwiseOR(i.cast("long"))))


def _same_window(x: Column, y: Column) -> Column:
    """Whether two numbers of :func:`_windows` differ in their place only."""
    return F.coalesce(x.bitwiseXOR(y).between(0, F.col("low")), F.lit(False))


def text_measures(docs: DataFrame) -> DataFrame:
    """doc_id, lang and counts of each whole text.

    n_words and word_chars (code points in words), n_symbols, n_lines (lines
    with a word), n_dup_lines (those equal to an earlier one) and
    n_repeat_words (words in 3-word windows found twice or more in the text,
    the first included).  Words are runs of anything but ASCII white space.  A
    null text has no words.  A missing lang column counts as null.
    """
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", lang.alias("lang"), text.alias("text")).select(
        "doc_id", "lang", F.length(_without(F.col("text"), WHITE_SPACE)).cast("long").alias("word_chars"),
        (F.length("text") - F.length(_without(F.col("text"), SYMBOLS))).cast("long").alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda line: F.length(_without(line, WHITE_SPACE)) > 0).alias("lines"),
        F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "").alias("words"))
    n = F.size("words")
    windows = split.select(
        "doc_id", "lang", "word_chars", "n_symbols", n.cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(n > 3, _windows(F.col("words"), n)).alias("marked"), _place_bits(n).alias("low"))
    places = F.sort_array(F.transform(
        F.filter("marked", lambda x, i: _same_window(x, F.get("marked", i - 1))
                 | _same_window(x, F.get("marked", i + 1))),
        lambda x: x.bitwiseAND(F.col("low"))))
    covered = windows.withColumn("places", places).drop("marked", "low")
    # A window adds three words, less those that the window before it covers too.
    repeated = F.aggregate(F.transform("places", lambda p, i: F.least(
        F.lit(3).cast("long"), p - F.coalesce(F.get("places", i - 1), F.lit(-3).cast("long")))),
        F.lit(0).cast("long"), lambda total, added: total + added)
    return covered.withColumn("n_repeat_words", F.coalesce(repeated, F.lit(0).cast("long"))).drop("places")


def _measure(rule: str) -> Column:
    words = F.greatest("n_words", F.lit(1))
    return {"symbols_per_word": F.col("n_symbols") / words,
            "repeated_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
            "repeated_words": F.col("n_repeat_words") / words,
            "word_length": F.col("word_chars") / words}[rule]


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """Probability of at most ``k`` hits in ``n`` draws that hit with probability ``p``.

    The terms are summed as logarithms, from the first to the last.
    """
    n, odds = n.cast("double"), F.log(F.lit(p / (1 - p)))
    first = n * F.log(F.lit(1 - p))
    start = F.struct(first.alias("term"), first.alias("total"))

    def add(state: Column, i: Column) -> Column:
        term = state["term"] + F.log((n - i + 1) / i) + odds
        most = F.greatest(term, state["total"])
        return F.struct(term.alias("term"), (most + F.log1p(F.exp(-F.abs(term - state["total"])))).alias("total"))

    return F.when(k < 1, F.exp(first)).otherwise(
        F.aggregate(F.sequence(F.lit(1).cast("long"), F.greatest(k, F.lit(1).cast("long"))), start, add,
                    lambda state: F.exp(state["total"])))


def certified_cutoffs(measures: DataFrame, labels: DataFrame, limit: float = 0.04, risk: float = 0.05) -> DataFrame:
    """For each stratum (lang) the strictest cutoffs that are proven safe: lang, rule, cutoff.

    ``labels`` has doc_id and quality (1: good).  All rules are tested together
    against the whole ``limit``, from their loosest cutoffs to their strictest,
    up to the first failure; such a fixed order needs no correction for the
    number of cutoffs.  Cutoffs fail if the good texts that they reject were as
    few with a probability above the allowed risk, were the true rejection rate
    ``limit`` (exact binomial test).  So with probability ``1 - risk`` the rules
    reject at most ``limit`` of the good texts of every stratum.

    A rule may not suit a language, as word length where no spaces are written.
    Every smaller set of rules is therefore tested in the same way.  All rules
    together have half of the risk, the smaller sets share the other half, and
    the largest set with safe cutoffs is taken.  A stratum with too few labels
    has none.  Null languages are a stratum.
    """
    good = labels.filter("quality = 1").select(F.col("doc_id").alias("__good")).distinct()
    steps = len(next(iter(RULES.values())))
    # How many of its cutoffs a text is above, for each rule.
    sample = measures.join(good, measures["doc_id"] == good["__good"]).select("lang", *[
        sum((_measure(rule) > c).cast("int") for c in cutoffs).alias(rule) for rule, cutoffs in RULES.items()
    ]).groupBy("lang", *RULES).agg(F.count("*").alias("texts"))
    strata = max(1, sample.select("lang").distinct().count())
    sets = [s for k in range(1, len(RULES) + 1) for s in combinations(RULES, k)]
    counts = sample.select("lang", "texts", F.posexplode(F.array(*[
        F.greatest(F.lit(0), *s) for s in sets])).alias("set", "above")).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("step")).groupBy("lang", "set", "step").agg(
        F.sum("texts").alias("n"), F.sum(F.when(F.col("above") > F.col("step"), F.col("texts")).otherwise(0)).alias("rejected"))
    allowed = F.when(F.col("set") == len(sets) - 1, risk / 2 / strata).otherwise(risk / 2 / strata / (len(sets) - 1))
    safe = F.when(F.col("rejected") <= limit * F.col("n"),
                  binomial_tail(F.col("rejected"), F.col("n"), limit) <= allowed).otherwise(False)
    size = F.element_at(F.array(*[F.lit(len(s)) for s in sets]), F.col("set") + 1)
    best = counts.groupBy("lang", "set").agg(
        F.coalesce(F.max(F.when(~safe, F.col("step") + 1)), F.lit(0)).alias("step")).filter(F.col("step") < steps).groupBy(
        "lang").agg(F.max(F.struct(size.alias("size"), (-F.col("step")).alias("strict"), "set")).alias("best"))
    chosen = F.array(*[F.struct(F.lit(i).alias("set"), F.lit(-step).alias("strict"), F.lit(rule).alias("rule"),
                                F.lit(RULES[rule][step]).alias("cutoff"))
                       for i, s in enumerate(sets) for step in range(steps) for rule in s])
    return best.select("lang", "best", F.inline(chosen)).filter(
        "set = best.set and strict = best.strict").select("lang", "rule", "cutoff")


def quality_verdicts(docs: DataFrame, labels: DataFrame, limit: float = 0.04, risk: float = 0.05,
                     least_words: int = 50) -> DataFrame:
    """The counts of :func:`text_measures` and two verdicts for each document.

    base_failed: fewer than ``least_words`` words, or more than half of the
    words repeated.  kept: not base_failed, and within every certified cutoff
    of its language; see :func:`certified_cutoffs`.  Repeated rows get equal
    verdicts; no documents give no rows.
    """
    measures = Scratch(docs.sparkSession, "quality").save(text_measures(docs), "measures")
    base = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = measures.withColumn("base_failed", base)
    cutoffs = certified_cutoffs(judged.filter("not base_failed"), labels, limit, risk).groupBy(
        F.col("lang").alias("__lang")).pivot("rule", list(RULES)).agg(F.min("cutoff"))
    fails = F.lit(False)
    for rule in RULES:
        fails |= F.coalesce(_measure(rule) > F.col(rule), F.lit(False))
    return (judged.join(cutoffs, judged["lang"].eqNullSafe(cutoffs["__lang"]), "left")
            .withColumn("kept", ~F.col("base_failed") & ~fails).drop("__lang", *RULES))
