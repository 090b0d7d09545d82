"""Quality rules whose cutoffs are certified on labelled documents.

Each rule rejects documents whose measure exceeds a cutoff. For every stratum (a language, say) and rule, the
strictest cutoff is taken for which an exact binomial test on the stratum's good documents shows that the rule
rejects at most its share of the allowed false rejections. The confidence is corrected for the number of
strata and rules tested; a stratum with too few labels to certify any cutoff keeps the rule off.

Only built-in column functions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.tables import clashes, named_back, stored

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
#: Each rule's measure, and the cutoffs that may be certified, strictest first.
RULES = {
    "symbols": ("n_symbols / n_words", [0.02, 0.05, 0.1, 0.2, 0.5, 1.0]),
    "exclamations": ("n_exclamations / n_words", [0.02, 0.05, 0.1, 0.2, 0.5, 1.0]),
    "long_words": ("word_chars / n_words", [6.5, 7.0, 7.5, 8.0, 10.0, 15.0]),
    "dup_lines": ("n_dup_lines / n_lines", [0.1, 0.2, 0.3, 0.4, 0.5, 0.7]),
    "repeats": ("n_repeat_words / n_words", [0.02, 0.05, 0.1, 0.15, 0.2, 0.25]),
}
MEASURES = ["n_words", "word_chars", "n_symbols", "n_exclamations", "n_lines", "n_dup_lines", "n_repeat_words"]
FALSE_REJECTIONS = 0.02
RISK = 0.05


def _occurrences(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), characters, text))


def add_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds the columns named in MEASURES (long) and ``base_failed``; columns already named so are replaced.

    Words are runs of anything but ASCII white space. n_repeat_words counts the words that lie in a run of
    eight words found more than once in the text. A null text has no words.
    """
    taken = clashes(docs, ["_words", "_lines", "_hashes", "_runs", "_ordered", "_starts"])
    docs, text_col = docs.withColumnsRenamed(taken), taken.get(text_col, text_col)
    text = F.coalesce(F.col(text_col), F.lit(""))
    inner = F.trim(text, F.lit(SPACES))
    split = docs.drop(*[c for c in [*MEASURES, "base_failed"] if c != text_col]).withColumns({
        "_words": F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, "[ \\t-\\r]+")),
        "_lines": F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(SPACES)) != ""),
        "n_symbols": _occurrences(text, SYMBOLS).cast("long"), "n_exclamations": _occurrences(text, "!").cast("long")})
    counted = split.withColumns({
        "n_words": F.size("_words").cast("long"), "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_hashes": F.transform("_words", lambda w: F.xxhash64(w))}).drop("_words", "_lines")
    starts = F.when(F.size("_hashes") >= WINDOW, F.sequence(F.lit(1), F.size("_hashes") - WINDOW + 1)).otherwise(F.array().cast("array<int>"))
    runs = counted.withColumn("_runs", F.transform(starts, lambda i: F.xxhash64(F.slice("_hashes", i, WINDOW)))).drop("_hashes")
    # Few texts repeat a run; only theirs are sorted to find where equal runs start.
    placed = F.sort_array(F.transform("_runs", lambda run, at: F.struct(run.alias("run"), at.alias("at"))))
    ordered = runs.withColumn("_ordered", F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), placed)).drop("_runs")
    repeated = F.expr("""sort_array(transform(filter(_ordered, (x, i) ->
        (i > 0 and _ordered[greatest(i - 1, 0)].run = x.run)
        or (i < size(_ordered) - 1 and _ordered[least(i + 1, size(_ordered) - 1)].run = x.run)), x -> x.at))""")
    covered = F.expr(f"""aggregate(_starts, named_struct('words', 0L, 'last', {-WINDOW}),
        (s, at) -> named_struct('words', s.words + least({WINDOW}, at - s.last), 'last', at), s -> s.words)""")
    measured = (ordered.withColumn("_starts", repeated).drop("_ordered")
                .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_starts")
                .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))))
    return named_back(measured, taken)


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Bin(n, p), summed exactly on the log scale; null from k = n p on, where it is no small value."""
    from math import log, log1p
    start = n * log1p(-p)
    step = lambda s, i: s["term"] + F.log((n - i + 1) / i) + log(p) - log1p(-p)
    add = lambda s, i: F.struct(step(s, i).alias("term"), (F.greatest(s["sum"], step(s, i)) + F.log1p(
        F.exp(-F.abs(s["sum"] - step(s, i))))).alias("sum"))
    terms = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.when(k < n * p, F.exp(F.aggregate(terms, F.struct(start.alias("term"), start.alias("sum")), add, lambda s: s["sum"])))


def certify(good: DataFrame, stratum: str, false_rejections: float = FALSE_REJECTIONS, risk: float = RISK) -> DataFrame:
    """The certified cutoffs: a row for each stratum of ``good`` (measured documents known to be good).

    With probability 1 - risk, no stratum loses more than ``false_rejections`` of its good documents. Cutoffs of
    one rule are tested from the loosest on, which needs no correction; strata and rules are corrected for.
    """
    good = good.where(~F.col("base_failed"))
    rejected = [F.sum(F.when(F.expr(measure) > cutoff, 1).otherwise(0)).alias(f"{rule}_{i}")
                for rule, (measure, cutoffs) in RULES.items() for i, cutoff in enumerate(cutoffs)]
    counts = stored(good.groupBy(F.col(stratum).alias("stratum")).agg(F.count("*").alias("n"), *rejected), "rules-counts")
    tests = counts.count() * len(RULES)
    cut = {}
    for rule, (_, cutoffs) in RULES.items():
        passes = [F.when(binomial_tail(F.col(f"{rule}_{i}"), F.col("n"), false_rejections / len(RULES)) <= risk / max(tests, 1),
                         F.lit(cutoff)) for i, cutoff in enumerate(cutoffs)]
        cut[f"max_{rule}"] = F.coalesce(*passes)
    return stored(counts.select("stratum", "n", *[c.alias(name) for name, c in cut.items()]), "rules-cutoffs")


def add_verdict(measured: DataFrame, cutoffs: DataFrame, stratum: str) -> DataFrame:
    """Adds ``kept``: the document passes the base rules and every rule certified for its stratum."""
    taken = clashes(measured, ["_cut"])
    measured, stratum = measured.withColumnsRenamed(taken), taken.get(stratum, stratum)
    held = cutoffs.select(F.struct("*").alias("_cut"))
    within = reduce(lambda a, b: a & b, [F.coalesce(F.expr(measure) <= F.col(f"_cut.max_{rule}"), F.lit(True))
                                         for rule, (measure, _) in RULES.items()])
    judged = (measured.join(held, F.col(f"`{stratum}`").eqNullSafe(F.col("_cut.stratum")), "left")
              .withColumn("kept", F.when(F.col("base_failed"), False).otherwise(within)).drop("_cut"))
    return named_back(judged, taken)


def labelled_good(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """The measured documents that a label calls good (quality 1) and none calls bad."""
    good = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("_q")).where("_q = 1")
    return measured.join(good, "doc_id", "left_semi")
