"""Quality rules: counts that reject a text outright, and outliers among texts of its language and source.

The outlier rule estimates, for every language and source, the centre and
spread of the statistics of the most concentrated part of its documents
(minimum covariance determinant) and rejects a document whose squared
Mahalanobis distance is extreme. Documents of a small group are judged by the
estimate of their language, or of the whole corpus where that is small too.
Each improving step is a sum over all documents, so no group is ever gathered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.plans.storage import written

BLANKS = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(65, 91))
MARKS = b"!?\"'()[]{}=+/\\_~^@"
WINDOW = 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks"]
#: The least spread that each statistic counts with, as in most groups the larger part has no symbols or repeats at all.
FLOORS = {"length": 0.5, "word_length": 0.25, "symbols": 0.05, "dup_lines": 0.2, "repeats": 0.2, "upper": 0.06, "marks": 0.06}
CORE = 0.75  # share of a group's documents that its estimate rests on
STEPS = 4
SALTS = 32  # shares that every group is dealt to, as one source may hold a third of all documents
SMALL_GROUP = 50  # documents that an estimate needs; smaller groups go by a wider one
ALL = "*"  # in place of a source or language: all of them
MAX_DISTANCE = 32.0  # squared; 7 normal statistics go beyond it four times in 100,000


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words in windows of ``window`` words that occur twice or more in the text, the first one included."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words], np.int64)
    runs = ids[:n]
    for k in range(1, window):  # runs of k words get numbers, then runs of k + 1
        runs = np.unique(runs * len(number) + ids[k : k + n], return_inverse=True)[1]
    twice = np.bincount(runs)[runs] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(twice)
    edges[: n][starts] += 1
    np.subtract.at(edges, starts + window, 1)
    return int((np.cumsum(edges) > 0).sum())


def text_counts(text: str) -> tuple[int, ...]:
    """The numbers named in COUNTS; words lie between ASCII blanks."""
    data = text.encode()
    words = data.split()
    chars = len(text) - len(data) + len(data.translate(None, BLANKS))
    lines = [line for line in data.split(b"\n") if line.strip()]
    upper = sum(map(str.isupper, text)) if not text.isascii() else len(data) - len(data.translate(None, UPPER))
    marks = len(data) - len(data.translate(None, MARKS))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated_words(words), upper, marks


def with_counts(documents: DataFrame) -> DataFrame:
    """The other columns with the text's counts in place of the text and of columns of their names."""
    others = [c for c in documents.columns if c not in ("text", "n_lines", *COUNTS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([(*text_counts(t), t.count("\n") + 1) for t in (x.as_py() or "" for x in batch.column(0))], np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *map(pa.array, rows.reshape(-1, 8).T)], names=[*others, *COUNTS, "n_lines"])

    schema = documents.select(*others, *(F.lit(0).cast("long").alias(c) for c in (*COUNTS, "n_lines"))).schema
    return documents.select(F.col("text").cast("string"), *others).mapInArrow(run, schema)


def statistics() -> Column:
    """The vector that outliers are judged by, each number in units of its least spread."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    share = lambda part, whole: F.sqrt(F.col(part) / whole)
    values = {
        "length": F.log(words), "word_length": F.log(chars / words), "symbols": share("n_symbols", chars), "dup_lines": share("n_dup_lines", F.col("n_lines")),
        "repeats": share("n_repeat_words", words), "upper": share("n_upper", chars), "marks": share("n_marks", chars),
    }
    return F.array(*(values[name] / floor for name, floor in FLOORS.items()))


def _estimates(rows: DataFrame) -> DataFrame:
    """Each group's centre and inverse covariance from sums over ``rows``; a spread of one floor is added."""
    p = len(FLOORS)
    x = [F.col("x")[i] for i in range(p)]
    sums = [F.sum(a) for a in x] + [F.sum(x[i] * x[j]) for i in range(p) for j in range(i, p)]
    moments = rows.groupBy("lang", "source").agg(F.count("*").cast("double").alias("n"), F.array(*sums).alias("sums"))

    def invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        upper = np.triu_indices(p)
        for batch in batches:
            out = []
            for n, s in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                centre, cov = np.array(s[:p]) / n, np.zeros((p, p))
                cov[upper] = np.array(s[p:]) / n
                cov = cov + np.triu(cov, 1).T - np.outer(centre, centre)
                out.append((centre.tolist(), np.linalg.inv(cov + np.eye(p)).ravel().tolist()))
            columns = zip(*out) if out else [[]] * 2
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *(pa.array(c, pa.list_(pa.float64())) for c in columns)], names=["lang", "source", "centre", "inverse"])

    return moments.mapInArrow(invert, "lang string, source string, centre array<double>, inverse array<double>")


def _distance() -> Column:
    p = len(FLOORS)
    off = [F.col("x")[i] - F.col("centre")[i] for i in range(p)]
    return sum(off[i] * off[j] * F.col("inverse")[i * p + j] * (1 if i == j else 2) for i in range(p) for j in range(i, p))


def _with_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Joins rows with what is known of their group, each of its shares by itself."""
    return rows.join(groups.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))), ["lang", "source", "salt"])


def _in_wider_groups(rows: DataFrame) -> DataFrame:
    """Each row three times: among those of its lang and source, of its lang, and among all."""
    group = lambda lang, source: F.struct(lang.alias("lang"), source.alias("source"))
    groups = F.array(group(F.col("lang"), F.col("source")), group(F.col("lang"), F.lit(ALL)), group(F.lit(ALL), F.lit(ALL)))
    return rows.select(F.explode(groups).alias("group"), "salt", "x").select("group.*", "salt", "x")


def _judging_groups(groups: DataFrame) -> DataFrame:
    """The groups that are large enough, and of the wider ones only those that a small group needs."""
    large, small = groups.where(F.col("size") >= SMALL_GROUP), groups.where(F.col("size") < SMALL_GROUP)
    wider = small.select(F.when(F.col("source") == ALL, ALL).otherwise(F.col("lang")).alias("lang"), F.lit(ALL).alias("source")).distinct()
    return large.where(F.col("source") != ALL).union(large.join(wider, ["lang", "source"], "left_semi"))


def outlier_distances(rows: DataFrame) -> DataFrame:
    """Adds ``distance``, squared, to rows with lang, source (not null) and the vector x; null if there are under 50 rows in all."""
    spark = rows.sparkSession
    rows = rows.withColumn("salt", F.pmod(F.xxhash64("x"), F.lit(SALTS)).cast("int"))
    members = _in_wider_groups(rows)
    medians = F.array(*(F.expr(f"percentile_approx(x[{i}], 0.5)") for i in range(len(FLOORS))))
    groups = written(spark, members.groupBy("lang", "source").agg(F.count("*").alias("size"), medians.alias("centre")), "quality_groups")
    identity = F.array(*(F.lit(float(i == j)) for i in range(len(FLOORS)) for j in range(len(FLOORS))))
    first = _judging_groups(groups).select("lang", "source", "centre", identity.alias("inverse"))  # medians, each number for itself
    estimate = written(spark, first, "quality_groups")
    for _ in range(STEPS):
        judged = _with_groups(members, estimate).select("lang", "source", "salt", "x", _distance().alias("distance"))
        limits = judged.groupBy("lang", "source").agg(F.percentile_approx("distance", CORE).alias("limit"))
        core = _with_groups(judged, limits).where("distance <= limit")
        estimate = written(spark, _estimates(core), "quality_groups")
    of_source, of_lang, of_all = F.col("source") != ALL, (F.col("source") == ALL) & (F.col("lang") != ALL), F.col("lang") == ALL
    known = estimate.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    for name, which, keys in (("narrow", of_source, ["lang", "source", "salt"]), ("wide", of_lang, ["lang", "salt"]), ("widest", of_all, ["salt"])):
        rows = rows.join(known.where(which).select(*keys, F.struct("centre", "inverse").alias(name)), keys, "left")
    nearest = F.coalesce("narrow", "wide", "widest")
    rows = rows.withColumns({"centre": nearest["centre"], "inverse": nearest["inverse"]})
    return rows.withColumn("distance", _distance()).drop("narrow", "wide", "widest", "centre", "inverse", "salt")


def judge_documents(documents: DataFrame) -> DataFrame:
    """Returns each row's columns but the text, with the counts, base_failed, distance and kept.

    base_failed: under 10 words, or over a fifth of the words in repeated
    windows of five. kept: not base_failed, and no outlier among documents of
    the same lang and source; where these are under 50, of the same lang, and
    where these are too, of the whole table. A table with under 50 documents
    to judge has no outliers. A null text counts as empty and fails; null lang
    or source is a value of its own. Repeated rows are judged alike and an
    empty table gives no row.
    """
    spark = documents.sparkSession
    missing = [F.lit(None).cast("string").alias(c) for c in ("lang", "source") if c not in documents.columns]
    plain = documents.drop("x", "distance", "base_failed", "kept").select("*", *missing)
    named = [F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")).alias(c) for c in ("lang", "source")]
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counted = with_counts(plain).withColumn("base_failed", failed).withColumn("x", statistics())
    counted = written(spark, counted.withColumns({c: named[i] for i, c in enumerate(("lang", "source"))}), "quality_counts")
    judged = outlier_distances(counted.where("not base_failed")).select(*counted.columns, "distance")
    rejected = counted.where("base_failed").withColumn("distance", F.lit(None).cast("double"))
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= MAX_DISTANCE)
    unnamed = {c: F.when(F.col(c) != "", F.substring(c, 2, 1 << 30)) for c in ("lang", "source")}
    return judged.union(rejected).withColumn("kept", kept).withColumns(unnamed).drop("x", "n_lines")


def judge_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdicts for the whole ``documents`` table."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    columns = ["doc_id", *COUNTS[:5], "base_failed", "kept", "distance"]
    return judge_documents(documents).select(*columns)
