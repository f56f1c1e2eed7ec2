"""Credentials in texts, with a random forest that removes false findings.

Candidates are long unbroken values that hold a digit or are assigned to
anything, and every whole value that is assigned to a credential's name. The forest judges each by its length, how its characters change,
how much of it is made of the document's own words, the document's path and
the words beside it. It learns from labelled findings. Without any, findings
whose form or context is beyond doubt are judged by that, and teach the forest
how credentials are made; it then judges the rest by their characters alone,
as there is nothing telling around them. Keys of the forms that providers issue
are credentials whatever the forest says.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.llm.forest import Forest
from quoteloom.plans.storage import written

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_\-])(?:(?=[A-Za-z+/_\-]*\d)|(?<=[=:\"']))[A-Za-z0-9+/_\-]{12,}={0,2}")
#: Forms that providers give to their keys.
ISSUED = re.compile(r"AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|AIza[A-Za-z0-9_\-]{35}|sk_live_[A-Za-z0-9]{16,}")
_NAME = r"(?i:passw(?:or)?d|pwd|secret|token|api_?key|access_?key|credential)s?"
_ASSIGNED = r"[\"']?\s*(?:=>|:=|[=:])\s*"
NAMES = re.compile(rf"{_NAME}(?:\W{{1,5}}|{_ASSIGNED}[\"']?)$")
_END = r"(?=[\"'](?:[\s,;:)}\]]|$))"  # a closing quote
_QUOTED = "|".join(rf"{q}((?:[^{q}\\\n]|\\.)++{_END}|(?:[^{q}\\\s]|\\\S)+)" for q in "\"'")
#: A value assigned to a credential's name: up to its closing quote, where one ends it, else up to a blank or quote of its kind.
NAMED = re.compile(rf"{_NAME}{_ASSIGNED}(?:{_QUOTED}|([^\s\"']\S*?)(?:{_END}|(?=\s|$)))")
STEMS = ("passw", "pwd", "secret", "token", "key", "credential")  # a text without these has no named value
#: What stands for a value that is elsewhere.
REFERENCES = re.compile(r"\$\{.*|\{\{.*|<.*>|%\w+%|[A-Za-z_][\w.]*\(.*")
_EXAMPLE = "(?:example|changeme|placeholder|dummy|sample|x{6,}|test)"
EXAMPLES = re.compile(rf"(?i)(?<![^\W_]){_EXAMPLE}(?![^\W_])")  # whole words
EXAMPLE_PATHS = re.compile(rf"(?i)(?<![^/\\]){_EXAMPLE}(?![^/\\.])")  # whole path parts
NEARBY = 40  # characters before and after a value that count as its neighbours
BUCKETS = 16  # neighbouring words and path parts count by hash
SAMPLE = 20_000  # labelled findings that the forest is fitted on at most, half of them credentials
SHAPE = 9  # features that come from the value's own characters; the others tell what stands around it
MARK = "[secret]"


def features(value: str, before: str, after: str, path: str, text_words: set[str]) -> list[float]:
    """What the forest sees of a finding."""
    kinds = ["0" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else "-" for c in value]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:])) / max(1, len(value) - 1)
    pairs = [a + b for a, b in zip(value.lower(), value.lower()[1:])] or [value]
    letters = re.findall(r"[a-z]{3,}", value.lower())
    row = [
        len(value), changes, len(set(pairs)) / len(pairs), *(kinds.count(k) / len(value) for k in "0Aa"), len(set(value)) / len(value),
        sum(len(w) for w in letters if w in text_words) / len(value), max(map(len, letters), default=0) / len(value),
        float(bool(NAMES.search(before))), float(bool(EXAMPLES.search(value))), float(bool(EXAMPLE_PATHS.search(path))),
    ]
    hashed = [0.0] * BUCKETS
    for word in re.findall(r"\w+", before)[-2:] + re.findall(r"\w+", after)[:1] + re.findall(r"\w+", path):
        hashed[zlib.crc32(word.lower().encode()) % BUCKETS] += 1
    return row + hashed


def sure_label(value: str, before: str, path: str, text_words: set[str]) -> bool | None:
    """Whether a finding is a credential, where form and context leave no doubt; else None."""
    if ISSUED.search(value):
        return True
    if EXAMPLES.search(value):
        return False
    if NAMES.search(before):
        words, plain = re.findall(r"[a-z]{3,}", value.lower()), value.strip(".,;:!?()")
        if REFERENCES.fullmatch(value) or (words and text_words.issuperset(words) and not re.search(r"\d", value)):
            return False
        return True if re.search(r"[^\W\d_]", plain) and (re.search(r"[\d\W]", plain) or len(plain) >= 12) else None
    return False if EXAMPLE_PATHS.search(path) or value.isdigit() or re.search(r"[a-z]{8}", value) else None


def _findings(text: str, path: str) -> list[tuple[int, str, str, list[float], bool | None]]:
    """Start, value, text before it, features and sure label of every candidate; one may lie within another."""
    found, lower = {m.span() for m in CANDIDATE.finditer(text)}, text.lower()
    if any(stem in lower for stem in STEMS):
        found |= {m.span(m.lastindex) for m in NAMED.finditer(text)}
    words = set(re.findall(r"[a-z]{3,}", masked(text, found, " ").lower())) if found else set()
    out = []
    for start, end in sorted(found):
        value, before, after = text[start:end], text[max(0, start - NEARBY) : start], text[end : end + NEARBY]
        out.append((start, value, before, features(value, before, after, path, words), sure_label(value, before, path, words)))
    return out


def masked(text: str, spans: Iterable[tuple[int, int]], mark: str = MARK) -> str:
    """The text with ``mark`` in place of every span; a span within another goes with it."""
    parts, at = [], 0
    for start, end in sorted(spans, key=lambda span: (span[0], -span[1])):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join(parts) + text[at:]


def _with_path(documents: DataFrame, path: str) -> list:
    known = F.coalesce(F.col(path).cast("string"), F.lit("")) if path in documents.columns else F.lit("")
    return [F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), known.alias("path")]


def fit_forest(findings: DataFrame | None, documents: DataFrame, path: str, sample: int) -> Forest | None:
    """Fits on ``sample`` findings at most, half for each label, picked by hash from the whole table.

    The rarer label's findings are repeated, so that a few credentials weigh as
    much as any number of harmless values.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, where in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows += [(float(label), seen) for *_, seen, label in _findings(text, where) if label is not None]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 2, (pa.float64(), pa.list_(pa.float64())))], names=["label", "seen"])

    def given(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(float(r["label"]), features(r["value"], r["before"] or "", r["after"] or "", r["path"] or "", set(re.findall(r"[a-z]{3,}", (r["before"] or "").lower())))) for r in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 2, (pa.float64(), pa.list_(pa.float64())))], names=["label", "seen"])

    schema = "label double, seen array<double>"
    if findings is None:
        labelled = documents.select(*_with_path(documents, path)).mapInArrow(gather, schema)
    else:
        labelled = findings.select("value", "before", "after", "path", "label").where("length(value) > 0 and label is not null").mapInArrow(given, schema)
    labelled = written(documents.sparkSession, labelled.distinct(), "labelled_findings")
    picked = [labelled.where(F.col("label") == label).orderBy(F.xxhash64("seen")).limit((sample + 1) // 2).collect() for label in (0.0, 1.0)]
    most = max(map(len, picked))
    rows = [same[i % len(same)] for same in picked if same for i in range(most)]
    columns = SHAPE if findings is None else None
    return Forest(np.array([r.seen[:columns] for r in rows]), np.array([r.label for r in rows])) if rows else None


def judged(found: list[tuple], forest: Forest | None, own_labels: bool) -> np.ndarray:
    """Each finding's probability, from rows that end with value, text before it, features and sure label."""
    if not found or forest is None:
        return np.ones(len(found))
    sure = forest.probability(np.array([x[-2][: SHAPE if own_labels else None] for x in found]))
    if own_labels:
        sure = np.array([p if x[-1] is None else float(x[-1]) for x, p in zip(found, sure)])
    return np.where([bool(ISSUED.search(x[-4])) for x in found], 1.0, sure)


def _scan(documents: DataFrame, forest: Forest | None, path: str, threshold: float, redact: bool, own_labels: bool) -> DataFrame:
    shipped = documents.sparkSession.sparkContext.broadcast(forest)
    others = [c for c in documents.columns if c != "text"] if redact else ["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, *x) for i, (text, where) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())) for x in _findings(text, where)]
            sure = judged(found, shipped.value, own_labels)
            if redact:
                texts = batch.column(2).to_pylist()
                spans = defaultdict(list)
                for (i, start, value, *_), p in zip(found, sure):
                    if p >= threshold:
                        spans[i].append((start, start + len(value)))
                for i, secrets in spans.items():
                    texts[i] = masked(texts[i], secrets)
                yield pa.RecordBatch.from_arrays([*batch.columns[3:], pa.array(texts, pa.string())], names=[*others, "text"])
            else:
                ids = batch.column(3).take(pa.array([x[0] for x in found], pa.int64()))
                rows = [(x[1], len(x[2]), "issued" if ISSUED.search(x[2]) else "named" if NAMES.search(x[3]) else "other", float(p), bool(p >= threshold)) for x, p in zip(found, sure)]
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.float64(), pa.bool_())
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, kinds))], names=["doc_id", "start", "length", "kind", "probability", "is_secret"])

    columns = documents.select(*_with_path(documents, path), F.col("text").cast("string").alias("whole"), *(F.col(c).alias(f"c{i}") for i, c in enumerate(others)))
    if not redact:
        return columns.mapInArrow(run, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, start long, length long, kind string, probability double, is_secret boolean")
    return columns.mapInArrow(run, documents.select(*others, F.col("text").cast("string")).schema).select(documents.columns)


def scan_secrets(documents: DataFrame, findings: DataFrame | None = None, path: str = "source", threshold: float = 0.5, sample: int = SAMPLE) -> DataFrame:
    """Returns a row per candidate: doc_id, start, length, kind, probability and is_secret; never the value itself.

    A candidate may lie within another, such as a key in a longer named value.

    ``findings`` are labelled ones: value, before, after, path, label (0 or 1).
    Null and empty texts have no candidates, repeated rows are scanned each,
    and an empty table gives no row. Without any labelled finding every
    candidate counts as a secret.
    """
    return _scan(documents, fit_forest(findings, documents, path, sample), path, threshold, redact=False, own_labels=findings is None)


def redact_secrets(documents: DataFrame, findings: DataFrame | None = None, path: str = "source", threshold: float = 0.5, sample: int = SAMPLE) -> DataFrame:
    """The same rows and columns with ``[secret]`` in place of every secret; null texts stay null."""
    return _scan(documents, fit_forest(findings, documents, path, sample), path, threshold, redact=True, own_labels=findings is None)


def scan_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings in the whole ``documents`` table."""
    return scan_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
