"""Quality rules for texts: fixed limits, then robust multivariate outliers within each language and source.

What is normal differs by language and source.  For each of them the
minimum-covariance-determinant method estimates centre and covariance of the
texts' statistics from the three quarters that lie closest together, so junk
does not shift the estimate that should expose it.  It begins from several sets of
texts and keeps the end result with the smallest determinant.  A text is rejected
if its Mahalanobis distance from the centre is very large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.storage import measured, stored

WORDS = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
# Share of a group that the estimate rests on, and rounds of re-estimation.
CORE, ROUNDS = 0.75, 4
# Random sets of texts from which the estimate also begins, and about how many texts each has.
RANDOM_STARTS, START_ROWS = 2, 20
# Sources with fewer texts have no reliable covariance; their language's, or else that of all texts, judges them.
LEAST_ROWS = 100
# Squared distance that rejects; a normal text exceeds it with a chance below one in a billion.
FARTHEST = 50.0
# Median of the squared distance of normal data in four dimensions.
_MEDIAN = 3.357
# Standard deviations that each statistic has at least, so that a source without any symbols does not reject the first one.
# Each is small enough for its statistic to reject by itself: in a source without any, repeated lines from 50% and repeated
# words from 40% on.  Those two are measured in percent: a refrain is common in good texts, and on a log scale it would weigh half as much as junk.
FLOORS = {"word_length": 0.1, "symbols": 0.5, "dup_lines": 7.0, "repeats": 5.6}
_POSITION = (1 << 30) - 1


def text_statistics(documents: DataFrame) -> DataFrame:
    """Add to doc_id, lang and source the counts that the rules use.

    n_words; word_chars (code points in words); n_symbols; n_lines (lines with a word);
    n_dup_lines (those that equal an earlier line); n_repeat_words (words inside runs of three
    words that occur more than once in the text, the first occurrence included).
    A null text has none of these.
    """
    rows = documents.select("doc_id", "lang", "source", F.xxhash64("doc_id", "text").alias("text_key"),
                            F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.select(
        "doc_id", "text_key", "lang", "source", F.regexp_extract_all("text", F.lit(WORDS), F.lit(0)).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.rlike(line, F.lit(WORDS))).alias("lines"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"))
    # Hashes of all runs of three words, in order of position.
    runs = F.when(F.size("words") >= 3, F.transform(F.sequence(F.lit(0), F.size("words") - 3), lambda i: F.xxhash64(
        F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)))).otherwise(F.array().cast("array<bigint>"))
    rows = rows.select("doc_id", "text_key", "lang", "source", "n_symbols", F.size("words").cast("long").alias("n_words"),
                       F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                       F.size("lines").cast("long").alias("n_lines"),
                       (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), runs.alias("runs"))
    # Sorted by hash with the position in the low bits, equal runs are neighbours.
    # Where the high bits of different hashes collide, whole hashes are sorted.
    keyed = F.transform("runs", lambda run, i: run.bitwiseAND(~_POSITION).bitwiseOR(i.cast("long")))
    high = F.array_distinct(F.transform("runs", lambda run: run.bitwiseAND(~_POSITION)))
    pairs = F.sort_array(F.transform("runs", lambda run, i: F.struct(run.alias("run"), i.cast("long").alias("i"))))
    rows = rows.withColumn("different", F.size(F.array_distinct("runs")))
    rows = rows.withColumn("order", F.when(F.col("different") == F.size("runs"), F.array().cast("array<bigint>"))
                           .when(F.size(high) == F.col("different"), F.sort_array(keyed)).otherwise(pairs.getField("i")))

    def run_at(entry: Column) -> Column:
        return F.get("runs", entry.bitwiseAND(_POSITION).cast("int"))

    repeated = F.filter("order", lambda x, i: F.coalesce(run_at(x) == run_at(F.get("order", i - 1)), F.lit(False))
                        | F.coalesce(run_at(x) == run_at(F.get("order", i + 1)), F.lit(False)))
    rows = rows.withColumn("places", F.sort_array(F.transform(repeated, lambda x: x.bitwiseAND(_POSITION))))
    covered = F.transform("places", lambda x, i: F.least(F.lit(3), F.coalesce(F.get("places", i + 1) - x, F.lit(3))))
    return rows.select("doc_id", "text_key", "lang", "source", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines",
                       F.aggregate(covered, F.lit(0).cast("long"), lambda total, x: total + x).alias("n_repeat_words"))


def _smallest_bin(rows: DataFrame, bin_: str, share: float) -> DataFrame:
    """For each group, the least bin up to which ``share`` of its rows lie."""
    counts = rows.groupBy("group", bin_).count()
    upto = F.sum("count").over(Window.partitionBy("group").orderBy(bin_))
    total = F.sum("count").over(Window.partitionBy("group"))
    return counts.where(F.col(bin_).isNotNull()).withColumn("upto", upto).withColumn("total", total).where(
        F.col("upto") >= share * F.col("total")).groupBy("group").agg(F.min(bin_).alias("cut"))


def _estimate(rows: DataFrame) -> DataFrame:
    """Mean of each group's statistics, the matrix w that turns deviations into independent units, and the determinant's logarithm."""
    names = list(FLOORS)
    pairs = [(i, j) for i in range(4) for j in range(i + 1)]
    sums = rows.groupBy("group").agg(*[F.avg(n).alias(f"m{i}") for i, n in enumerate(names)], *[
        F.covar_pop(names[i], names[j]).alias(f"c{i}{j}") for i, j in pairs])
    for i, name in enumerate(names):
        sums = sums.withColumn(f"c{i}{i}", F.col(f"c{i}{i}") + FLOORS[name] ** 2)
    # Cholesky factor l of the covariance, row by row, then its inverse.
    for i, j in pairs:
        rest = F.col(f"c{i}{j}") - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
        sums = sums.withColumn(f"l{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"l{j}{j}"))
    for i, j in pairs:
        rest = F.lit(1.0) if i == j else -sum((F.col(f"l{i}{k}") * F.col(f"w{k}{j}") for k in range(j, i)), F.lit(0.0))
        sums = sums.withColumn(f"w{i}{j}", rest / F.col(f"l{i}{i}"))
    size = sum((F.log(f"l{i}{i}") for i in range(4)), F.lit(0.0))
    return sums.select("group", size.alias("size"), *[f"m{i}" for i in range(4)], *[f"w{i}{j}" for i, j in pairs])


def _distance() -> Column:
    """The squared Mahalanobis distance of a row that is joined with its group's estimate."""
    off = [F.col(name) - F.col(f"m{i}") for i, name in enumerate(FLOORS)]
    return sum((F.pow(sum((F.col(f"w{i}{j}") * off[j] for j in range(i + 1)), F.lit(0.0)), 2) for i in range(4)), F.lit(0.0))


def _distances(rows: DataFrame, estimate: DataFrame) -> DataFrame:
    """The distance of each row, and its bin on a logarithmic scale."""
    joined = rows.join(measured(stored(estimate)), "group").withColumn("distance", _distance())
    return joined.select(*rows.columns, "distance", F.floor(16 * F.log2(F.col("distance") + 1e-6)).alias("bin"))


def _judges(usual: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Whose estimate judges each source, and to which estimates its texts contribute.

    Both have source_key and group.  A source with LEAST_ROWS texts is judged by its own
    estimate, others by their language's if that has as many, else by that of all texts.
    """
    sizes = usual.groupBy("lang", "source_key").count()
    spoken = F.sum("count").over(Window.partitionBy("lang"))
    levels = [F.concat(F.lit("source "), "source_key"), F.concat(F.lit("language "), F.to_json(F.struct("lang"))), F.lit("all")]
    judge = F.when(F.col("count") >= LEAST_ROWS, levels[0]).when(F.col("spoken") >= LEAST_ROWS, levels[1]).otherwise(levels[2])
    sizes = stored(sizes.withColumn("spoken", spoken).select("source_key", judge.alias("group"), F.array(*levels).alias("levels")))
    judges = sizes.select("source_key", "group")
    members = sizes.select("source_key", F.explode("levels").alias("group")).join(judges.select("group").distinct(), "group", "left_semi")
    return judges, stored(members.select("source_key", "group"))


def _first_estimates(usual: DataFrame) -> DataFrame:
    """Estimates to begin from: of the rows near the median in every statistic, and of random rows.

    The first character of their group tells them apart.
    """
    near = usual
    for name in FLOORS:
        binned = near.withColumn("bin", F.floor(F.col(name) * (5 / FLOORS[name])))
        near = near.join(measured(stored(_smallest_bin(binned, "bin", 0.5))), "group").withColumn(
            f"off_{name}", F.abs(F.col(name) / FLOORS[name] - F.col("cut") / 5)).drop("cut")
    near = near.withColumn("bin", F.floor(16 * F.log2(sum((F.pow(f"off_{name}", 2) for name in FLOORS), F.lit(1e-6)))))
    first = _core(near).select(F.concat(F.lit("0"), "group").alias("group"), *FLOORS)
    parts = usual.groupBy("group").agg(F.ceil(F.count("*") / START_ROWS).alias("parts"))
    numbers = F.explode(F.sequence(F.lit(1), F.lit(RANDOM_STARTS))).alias("start")
    drawn = usual.join(measured(stored(parts)), "group").select("*", numbers).where("pmod(xxhash64(text_key, start), parts) = 0")
    return _estimate(first.union(drawn.select(F.concat(F.col("start").cast("string"), "group"), *FLOORS)))


def judged_quality(documents: DataFrame) -> DataFrame:
    """Judge every text: its statistics, base_failed, distance and kept.

    base_failed: fewer than 50 words, or more than half of the words in repeated
    runs.  distance: squared robust distance from what is usual in the text's
    language and source, null for texts that failed.  Sources with under 100 other texts
    are measured by their language, and languages with under 100 by all texts.
    kept: neither failed nor farther than FARTHEST.

    text_key, a hash of doc_id and text, tells rows with equal or no doc_id apart.

    Reads doc_id, text, lang and source.  A null language or source is a group of
    its own.  Null and empty texts fail.  Repeated rows are judged alike, and
    an empty table gives an empty result.
    """
    share = {"word_length": F.log(F.col("word_chars") / F.greatest("n_words", F.lit(1)) + 1e-9),
             "symbols": F.log1p(100 * F.col("n_symbols") / F.greatest("n_words", F.lit(1))),
             "dup_lines": 100 * F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
             "repeats": 100 * F.col("n_repeat_words") / F.greatest("n_words", F.lit(1))}
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    stats = stored(text_statistics(documents).select("*", failed.alias("base_failed"), F.to_json(F.struct("lang", "source")).alias("source_key"),
                                                     *[c.alias(n) for n, c in share.items()]))
    judges, members = _judges(stats.where("not base_failed"))
    usual = stats.where("not base_failed").join(measured(members), "source_key").select("group", "text_key", *FLOORS)

    estimate = _first_estimates(usual)
    starts = F.explode(F.array(*[F.lit(str(i)) for i in range(RANDOM_STARTS + 1)])).alias("start")
    trials = usual.select("*", starts).select(F.concat("start", "group").alias("group"), *FLOORS)
    for _ in range(ROUNDS):
        estimate = _estimate(_core(_distances(trials, estimate)))
    fields = [name for name in estimate.columns if name != "group"]
    best = estimate.groupBy(F.expr("substring(group, 2)").alias("group")).agg(F.min(F.struct(*fields)).alias("best"))
    estimate = stored(best.select("group", "best.*"))

    found = _distances(usual, estimate)
    scale = _smallest_bin(found, "bin", 0.5).select("group", F.greatest(F.lit(1.0), F.pow(F.lit(2.0), F.col("cut") / 16) / _MEDIAN).alias("scale"))
    known = stored(judges.join(estimate.join(scale, "group"), "group").drop("group"))
    result = stats.join(measured(known), "source_key", "left").withColumn("distance", F.when(~F.col("base_failed"), _distance() / F.col("scale")))
    return result.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance",
                         (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= FARTHEST)).alias("kept"), "text_key")


def _core(rows: DataFrame) -> DataFrame:
    return rows.join(measured(stored(_smallest_bin(rows, "bin", CORE))), "group").where("bin <= cut")
