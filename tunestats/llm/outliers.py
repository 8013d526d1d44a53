"""Quality rules: multivariate outliers among documents of the same kind.

Each document is a vector of text statistics.  For every language and source,
the minimum covariance determinant method (Rousseeuw, 1984) finds the mean and
covariance of the most concentrated part of the documents, which outliers
cannot pull towards them.  Documents at a large Mahalanobis distance from that
part are rejected.

All of it is DataFrame operations: texts are read once, and each concentration
step is two aggregates over the statistics, combined before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestats.llm.staging import staged
from tunestats.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Share of a group's documents that the estimates rest on.
CORE_SHARE = 0.75
CONCENTRATION_STEPS = 4
#: Squared distances above this are rejected: a normal document passes it once in 100.
MAX_DISTANCE = 13.28
#: Half of all squared distances in four dimensions are below this if documents are normal.
MEDIAN_DISTANCE = 3.357
#: Smallest standard deviation of each statistic.  Most documents have no
#: symbols or repeats at all, which must not make a single one an outlier.
LEAST_DEVIATION = (0.1, 0.5, 0.7, 0.1)

_BLANKS = " \t\n\x0b\f\r"
_BLANK = r"[\x20\x09-\x0D]+"
_STATS = ("x0", "x1", "x2", "x3")


def _with(value: Column, body) -> Column:
    """``body`` of a value that is worked out once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words within three-word windows that occur twice or more in the array.

    Windows are compared by hash: sorted together with their positions, packed
    into one number each, equal ones become neighbours.
    """
    windows = F.size(words) - 2
    low = F.length(F.bin(windows))

    def high(value: Column) -> Column:
        return F.call_function("shiftrightunsigned", value, low)

    def up(value: Column) -> Column:
        return F.call_function("shiftleft", value, low)

    def place(value: Column) -> Column:
        return value - up(high(value))

    def packed(own: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), windows - 1),
            lambda i: up(high(F.xxhash64(F.get(own, i), F.get(own, i + 1), F.get(own, i + 2)))).bitwiseOR(i.cast("long")),
        )

    def positions(ordered: Column) -> Column:
        pairs = F.filter(
            F.sequence(F.lit(0), windows - 1), lambda i: high(F.get(ordered, i)) == high(F.get(ordered, i + 1))
        )
        both = F.flatten(F.transform(pairs, lambda i: F.array(place(F.get(ordered, i)), place(F.get(ordered, i + 1)))))
        return F.sort_array(F.array_distinct(both))

    start = F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("words"))
    covered = F.aggregate(
        _with(F.sort_array(_with(words, packed)), positions),
        start,
        lambda so, at: F.struct(at.alias("last"), (so["words"] + F.least(F.lit(3), at - so["last"])).alias("words")),
    )["words"]
    return F.when(windows > 1, covered).otherwise(F.lit(0).cast("long"))


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with counts of words and of what spoils a text.

    n_words; word_chars, the characters in words; n_symbols; n_dup_lines, lines
    with a word that equal an earlier line; n_repeat_words, words in three-word
    windows that occur twice or more.  A null text counts as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_BLANKS)) != "")
    trimmed = F.btrim(text, F.lit(_BLANKS))
    return (
        docs.withColumn("_words", F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _BLANK)))
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
        .withColumn("n_symbols", F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"))
        .withColumn("n_dup_lines", _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"))
        .withColumn("n_repeat_words", _repeated_words(F.col("_words")))
        .drop("_words", text_col)
    )


def _vector() -> list[Column]:
    """The statistics as shares, transformed so that ordinary documents spread evenly."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return [
        F.log(chars / words),
        F.log1p(100 * F.col("n_symbols") / chars),
        F.log1p(F.col("n_dup_lines")),
        F.col("n_repeat_words") / words,
    ]


def _factored(groups: DataFrame) -> DataFrame:
    """Add the Cholesky factor l_ij of the covariances c_ij, and its determinant."""
    for i in range(len(_STATS)):
        for j in range(i + 1):
            left = F.col(f"c{i}{j}")
            for k in range(j):
                left = left - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            value = F.sqrt(F.greatest(left, F.lit(1e-12))) if i == j else left / F.col(f"l{j}{j}")
            groups = groups.withColumn(f"l{i}{j}", value)
    size = F.lit(1.0)
    for i in range(len(_STATS)):
        size = size * F.col(f"l{i}{i}")
    return groups.withColumn("size", size).drop(*(f"c{i}{j}" for i in range(4) for j in range(i + 1)))


def _distances(rows: DataFrame, groups: DataFrame, on: list[str]) -> DataFrame:
    """``rows`` with their squared Mahalanobis distance to their group's estimate."""
    found = rows.join(groups, on)
    for i in range(len(_STATS)):
        left = F.col(f"x{i}") - F.col(f"m{i}")
        for k in range(i):
            left = left - F.col(f"l{i}{k}") * F.col(f"z{k}")
        found = found.withColumn(f"z{i}", left / F.col(f"l{i}{i}"))
    return found.withColumn("distance", sum(F.col(f"z{i}") * F.col(f"z{i}") for i in range(len(_STATS)))).select(
        *rows.columns, "distance"
    )


def _moments(rows: DataFrame, on: list[str]) -> DataFrame:
    """Mean and covariance of each group, no statistic spreading less than it must."""
    pairs = [(i, j) for i in range(len(_STATS)) for j in range(i + 1)]
    sums = rows.groupBy(*on).agg(
        *(F.avg(x).alias(f"m{i}") for i, x in enumerate(_STATS)),
        *(F.avg(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"p{i}{j}") for i, j in pairs),
    )
    least = [F.lit(d * d) for d in LEAST_DEVIATION]
    return _factored(
        sums.select(
            *on,
            *(f"m{i}" for i in range(len(_STATS))),
            *(
                (F.col(f"p{i}{j}") - F.col(f"m{i}") * F.col(f"m{j}") + (least[i] if i == j else 0)).alias(f"c{i}{j}")
                for i, j in pairs
            ),
        )
    )


def fit_core(rows: DataFrame) -> DataFrame:
    """The estimate with the smallest covariance determinant for each ``kind`` of ``rows``.

    Two starts, all documents and those near the medians, are concentrated in
    turn on the ``CORE_SHARE`` of documents nearest to the last estimate.
    """
    on = ["kind", "start"]
    middle = rows.groupBy("kind").agg(*(F.percentile_approx(x, F.lit(0.5)).alias(f"m{i}") for i, x in enumerate(_STATS)))
    off = sum(F.abs(F.col(x) - F.col(f"m{i}")) / LEAST_DEVIATION[i] for i, x in enumerate(_STATS))
    near = rows.join(middle, "kind").withColumn("off", off)
    half = near.groupBy("kind").agg(F.percentile_approx("off", F.lit(0.5)).alias("half"))
    central = near.join(half, "kind").where("off <= half").select("kind", *_STATS, F.lit(1).alias("start"))
    twice = rows.withColumn("start", F.explode(F.array(F.lit(0), F.lit(1))))
    groups = staged(_moments(rows.select("kind", *_STATS, F.lit(0).alias("start")).unionByName(central), on), "core")
    for _ in range(CONCENTRATION_STEPS):
        apart = _distances(twice, groups, on)
        core = apart.groupBy(*on).agg(F.percentile_approx("distance", F.lit(CORE_SHARE)).alias("within"))
        groups = staged(_moments(apart.join(core, on).where("distance <= within"), on), "core")
    best = groups.groupBy("kind").agg(F.min(F.struct("size", "start")).alias("best"))
    return groups.join(best, "kind").where("start = best.start").drop("start", "best", "size")


def judge_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """Statistics and verdict of each document.

    Returns one row for each row of ``docs``: doc_id, the counts of
    ``text_statistics``, base_failed, kept and distance.  base_failed marks
    texts that are too short or repeat most of their words.  The others are
    kept unless they are outliers among those of their language and source.

    A null text counts as empty and fails.  Null languages and sources are a
    kind of their own.  A kind of one document keeps it.  Repeated rows and
    null ids are judged like any other.  Other columns are not read; an empty
    table gives none.
    """
    counted = text_statistics(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.to_json(F.struct(F.col(lang_col).alias("lang"), F.col(source_col).alias("source"))).alias("kind"),
            F.col(text_col).alias("text"),
        )
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    rows = staged(
        counted.withColumn("base_failed", failed).withColumns(dict(zip(_STATS, _vector()))), "text-statistics"
    )
    passed = rows.where("NOT base_failed")
    groups = fit_core(passed.select("kind", *_STATS))
    apart = staged(_distances(passed, groups, ["kind"]), "distances")
    spread = apart.groupBy("kind").agg(
        F.greatest(F.lit(1.0), F.percentile_approx("distance", F.lit(0.5)) / MEDIAN_DISTANCE).alias("spread")
    )
    judged = apart.join(spread, "kind").withColumn("distance", F.col("distance") / F.col("spread"))
    return (
        judged.drop("spread")
        .withColumn("kept", F.col("distance") <= MAX_DISTANCE)
        .unionByName(rows.where("base_failed").withColumns({"distance": F.lit(None).cast("double"), "kept": F.lit(False)}))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
        )
    )


def document_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict of every document within its language and source."""
    return judge_documents(read_table(spark, data_dir, "documents"))
