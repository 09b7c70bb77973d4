"""Quality rules: plain limits first, then multivariate outliers among the texts that pass them.

Each text is reduced to a few statistics (``with_statistics``), transformed so that they spread evenly. Within each
language and source, the minimum covariance determinant (MCD) gives the location and scatter of the core of the texts:
from each of three deterministic starts (the half of the texts nearest to the medians, the lower or the upper quartiles, in
units of the quartile spread), concentration steps take the mean and covariance of the half nearest to the last ones. The
result with the least determinant measures all texts by their Mahalanobis distance. A text beyond the chi-squared limit is
rejected; rejects do not blur the measure, since the core leaves them out.

Everything is built-in expressions and grouped sums. A group is only ever seen as partial sums and approximate
quantiles, whatever share of the rows it holds. Each statistic has a spread below which differences do not matter; its
square is added to the variance, so groups of any size, of equal texts or of one text, give defined distances.

Defined cases: texts without words, and missing texts, have statistics 0 and fail the base rule. Rows without a language
or source form groups of their own. Repeated rows count each. Other columns of the input are not read.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm import tables
from retentio.llm.joins import broadcast_if_small
from retentio.operators.shared import materialize

WINDOW = 5  # words in a window that counts as repeated
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
SYMBOLS = "[#*$%&|<>]"
SPACES = " \t\n\u000b\f\r"
WORD_BREAK = r"[\x20\x09-\x0D]+"
PLACE_BITS = 28  # of a window's sort key: more places than the longest possible text has
CONCENTRATION_STEPS = 4
GROUP = ("lang", "source")

# The transformed statistics, each with the spread below which differences do not matter.
FEATURES = {
    "log_words": ("ln(n_words)", 1.0),
    "word_length": ("ln(word_chars / n_words)", 0.25),
    "symbol_share": ("sqrt(n_symbols / word_chars)", 0.05),
    "repeat_share": ("sqrt(n_repeat_words / n_words)", 0.1),
    "dup_line_share": ("sqrt(n_dup_lines / n_words)", 0.05),
}
# For five normal statistics: the squared distance that 1 in 100,000 texts exceeds, and the factor that makes the
# covariance of the nearest half that of all texts.
DISTANCE_LIMIT = 30.86
HALF_FACTOR = 1.91


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space, in order; an empty list without any."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), lambda w: w != "")


def _with_equal_neighbour(items: Column, key: Callable[[Column], Column]) -> Column:
    """Those elements of a sorted list whose key equals that of the element before or after."""
    return F.filter(items, lambda x, i: (F.coalesce(key(F.get(items, i - 1)) == key(x), F.lit(False))
                                         | F.coalesce(key(F.get(items, i + 1)) == key(x), F.lit(False))))


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Number of words inside windows of ``window`` words that the list holds twice or more, the first included.

    Windows are sorted by a short hash with their place behind it, as plain integers. Only those whose hash has an equal
    neighbour, few in most texts, are then compared in full.
    """
    def place(key: Column) -> Column:
        return key.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int")

    def keys_of(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - window)
        return F.sort_array(F.transform(starts, lambda i: F.shiftleft(
            F.xxhash64(*[F.get(w, i + k) for k in range(window)]), PLACE_BITS).bitwiseOR(i.cast("long"))))

    def exact(candidates: Column, w: Column) -> Column:
        full = F.sort_array(F.transform(candidates, lambda k: F.struct(
            F.array_join(F.slice(w, place(k) + 1, window), " ").alias("words"), place(k).alias("start"))))
        return let(full, lambda f: F.sort_array(F.transform(
            _with_equal_neighbour(f, lambda x: x["words"]), lambda x: x["start"])))

    def covered(starts: Column) -> Column:
        zero = F.struct(F.lit(-window).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(starts, zero, lambda a, s: F.struct(
            s.alias("last"), (a["n"] + F.least(F.lit(window), s - a["last"])).alias("n")), lambda a: a["n"])

    def count(w: Column) -> Column:
        candidates = let(keys_of(w), lambda keys: _with_equal_neighbour(keys, lambda k: F.shiftright(k, PLACE_BITS)))
        return let(candidates, lambda c: F.when(F.size(c) == 0, 0).otherwise(covered(exact(c, w))))

    return let(words, lambda w: F.when(F.size(w) < window, 0).otherwise(count(w))).cast("long")


def repeated_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.trim(x, F.lit(SPACES)) != "")
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def with_statistics(docs: DataFrame) -> DataFrame:
    """Per text: words, characters in words, symbols, repeated lines and repeated words, and the base rule's verdict."""
    text = F.coalesce(F.col("text"), F.lit(""))
    plain = F.struct(
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        repeated_lines(text).alias("n_dup_lines"),
        let(words_of(text), lambda w: F.struct(
            F.size(w).cast("long").alias("n"), F.length(F.array_join(w, "")).cast("long").alias("chars"),
            repeated_words(w).alias("repeated"))).alias("w"))
    few = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (docs.select("doc_id", *GROUP, plain.alias("s"))
                .select("doc_id", *GROUP, F.col("s.w.n").alias("n_words"), F.col("s.w.chars").alias("word_chars"),
                        "s.n_symbols", "s.n_dup_lines", F.col("s.w.repeated").alias("n_repeat_words"))
                .withColumn("base_failed", few))


def _with_groups(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """The texts with the columns of their group, missing languages and sources included; ``groups`` is written first."""
    keys = [c for c in (*GROUP, "start") if c in groups.columns]
    small = broadcast_if_small(materialize(groups.withColumnsRenamed({c: f"_{c}" for c in keys})))
    return texts.join(small, reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys]))


def _starts(texts: DataFrame) -> DataFrame:
    """The deterministic starts of each group: its lower quartiles, medians and upper quartiles (``start`` 0 to 2), each with
    the quartile spreads as an uncorrelated scatter."""
    quartiles = [F.percentile_approx(f, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 1000).alias(f) for f in FEATURES]
    groups = texts.groupBy(*GROUP).agg(*quartiles).select("*", F.explode(F.array(*map(F.lit, range(3)))).alias("start"))
    columns = {}
    for i, (f, (_, floor)) in enumerate(FEATURES.items()):
        columns[f"m{i}"] = F.get(F.col(f), F.col("start"))
        columns[f"l{i}{i}"] = F.greatest((F.col(f)[2] - F.col(f)[0]) / 1.349, F.lit(floor))
        columns.update({f"l{i}{k}": F.lit(0.0) for k in range(i)})
    return groups.withColumns(columns).drop(*FEATURES)


def _core_scatter(texts: DataFrame) -> DataFrame:
    """Each group's mean and the Cholesky factor of its covariance over the texts marked as its core."""
    names = list(FEATURES)
    sums = [F.avg(f).alias(f"m{i}") for i, f in enumerate(names)]
    sums += [F.avg(F.col(names[i]) * F.col(names[k])).alias(f"p{i}{k}") for i in range(len(names)) for k in range(i + 1)]
    groups = texts.filter("core").groupBy(*GROUP, "start").agg(*sums)
    for i, f in enumerate(names):
        for k in range(i + 1):
            rest = HALF_FACTOR * (F.col(f"p{i}{k}") - F.col(f"m{i}") * F.col(f"m{k}"))
            rest = rest - sum((F.col(f"l{i}{j}") * F.col(f"l{k}{j}") for j in range(k)), F.lit(0.0))
            # Rounding may leave a variance slightly below zero.
            entry = F.sqrt(F.greatest(rest, F.lit(0.0)) + FEATURES[f][1] ** 2) if i == k else rest / F.col(f"l{k}{k}")
            groups = groups.withColumn(f"l{i}{k}", entry)
    return groups.select(*GROUP, "start", *[c for c in groups.columns if c[0] in "ml" and c[1:].isdigit()])


def _with_distance(texts: DataFrame, scatter: DataFrame) -> DataFrame:
    """Squared Mahalanobis distance of every text from its group's core, by forward substitution."""
    out = _with_groups(texts, scatter)
    for i, f in enumerate(FEATURES):
        rest = F.col(f) - F.col(f"m{i}") - sum((F.col(f"l{i}{k}") * F.col(f"y{k}") for k in range(i)), F.lit(0.0))
        out = out.withColumn(f"y{i}", rest / F.col(f"l{i}{i}"))
    distance = sum((F.col(f"y{i}") * F.col(f"y{i}") for i in range(len(FEATURES))), F.lit(0.0))
    return out.select(*texts.columns, distance.alias("distance"))


def _least_determinant(scatter: DataFrame) -> DataFrame:
    """For each group the scatter with the least determinant among its starts; of equal ones, that from the medians."""
    log_root = F.round(sum((F.ln(f"l{i}{i}") for i in range(len(FEATURES))), F.lit(0.0)), 6)
    entries = F.struct(*[c for c in scatter.columns if c not in (*GROUP, "start")])
    best = F.min_by(entries, F.struct(log_root, F.abs(F.col("start") - 1), "start"))
    return scatter.groupBy(*GROUP).agg(best.alias("_best")).select(*GROUP, "_best.*")


def with_outlier_distance(texts: DataFrame, steps: int = CONCENTRATION_STEPS) -> DataFrame:
    """Add each text's squared robust ``distance`` from the core of its language and source.

    ``texts`` has the columns of ``with_statistics`` with at least one word in each row, and is read twice in each step. All
    starts take their steps together, as groups of their own.
    """
    texts = texts.withColumns({f: F.expr(rule) for f, (rule, _) in FEATURES.items()})
    each = texts.select(*GROUP, *FEATURES, F.explode(F.array(*map(F.lit, range(3)))).alias("start"))
    scatter = _starts(texts)
    for _ in range(steps):
        measured = _with_distance(each, scatter)
        half = measured.groupBy(*GROUP, "start").agg(F.percentile_approx("distance", 0.5, 1000).alias("_half"))
        scatter = _core_scatter(_with_groups(measured, half).select(*each.columns, (F.col("distance") <= F.col("_half")).alias("core")))
    return _with_distance(texts, _least_determinant(scatter)).drop(*FEATURES)


def quality_verdicts(docs: DataFrame, limit: float = DISTANCE_LIMIT) -> DataFrame:
    """Per text its statistics, ``base_failed``, robust ``distance`` (null where the base rule fails) and ``kept``."""
    texts = materialize(with_statistics(docs))
    passed = with_outlier_distance(texts.filter(~F.col("base_failed")))
    failed = texts.filter("base_failed").withColumn("distance", F.lit(None).cast("double"))
    return passed.unionByName(failed).withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= limit))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    return quality_verdicts(tables.documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
