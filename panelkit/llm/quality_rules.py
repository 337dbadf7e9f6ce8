"""Quality rules: an ordered list of threshold conditions, learned from labelled statistics of texts.

Rules are learned one after the other (sequential covering). Each grows by the condition that best sets
poor documents apart from good ones on two thirds of the rows, is cut back on the last third, and is only
kept when nearly all rows it covers there are poor. The list becomes one Spark expression.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.tables import stored
from panelkit.llm.words import NON_BLANK, Words, annotate, mix, window_hashes
from panelkit.sources.tables import read_table

#: At most about so many labelled rows are learned from; they are drawn by a hash of the id.
MAX_ROWS = 50_000
#: A rule must be right on this share of the rows that it covers among those held out of its growth.
LEAST_PRECISION = 0.95
LEAST_ROWS = 5
MAX_RULES = 12
MAX_CONDITIONS = 4

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_letters",
          "n_digits", "n_marks", "n_distinct", "n_common")
_BYTES = np.arange(256)
_SYMBOLS = np.isin(_BYTES, list(b"#*$%&|<>"))
_UPPER = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
_LETTERS = _UPPER | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0xC0)
_DIGITS = (_BYTES >= 0x30) & (_BYTES <= 0x39)
_MARKS = np.isin(_BYTES, list(b"!?.,;:"))
_FIRST_BYTES = (_BYTES & 0xC0) != 0x80
_BLANKS = b" \t\n\x0b\x0c\r"


def _per_document(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])


def _statistics(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
    text = Words(data, offsets, NON_BLANK, lower=False)
    hashes, owners = text.hashes(), text.owners()
    own = mix(hashes + owners.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))  # the same word differs by document
    triples = window_hashes(own, 3)
    triples = triples[owners[2:] == owners[:-2]] if len(triples) else triples
    at = np.flatnonzero(owners[2:] == owners[:-2]) if len(owners) > 2 else np.zeros(0, int)
    _, inverse, n = np.unique(triples, return_inverse=True, return_counts=True)
    edge = np.zeros(len(text) + 1, int)
    again = at[n[inverse] > 1]
    np.add.at(edge, again, 1)
    np.add.at(edge, again + 3, -1)
    _, first, n = np.unique(own, return_index=True, return_counts=True)
    distinct = np.bincount(owners[first], minlength=len(offsets) - 1)
    common = np.zeros(len(offsets) - 1, np.int64)
    np.maximum.at(common, owners[first], n)
    lines, repeated = [], []
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        full = [line for line in data[a:b].tobytes().split(b"\n") if line.strip(_BLANKS)]
        lines.append(len(full))
        repeated.append(len(full) - len(set(full)))
    inside = np.take(NON_BLANK & _FIRST_BYTES, data)
    columns = (text.counts(), _per_document(inside, offsets), _per_document(_SYMBOLS[data], offsets), repeated,
               _per_document(np.cumsum(edge[:-1]) > 0, text.bounds), lines, *(_per_document(x[data], offsets) for x in (_UPPER, _LETTERS, _DIGITS, _MARKS)),
               distinct, common)
    return [pa.array(c, pa.int64()) for c in columns]


def text_statistics(documents: DataFrame, keep: list[str]) -> DataFrame:
    """(document, the ``COUNTS``) of every document; a null text has none of anything."""
    return annotate(documents, keep, _statistics, ", ".join(f"{c} long" for c in COUNTS))


def features() -> dict[str, Column]:
    """What conditions may ask for, from the counts; 0 where a text has no words."""
    def share(part: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))

    return {
        "words": F.col("n_words").cast("double"),
        "word_length": share("word_chars", "n_words"),
        "symbols_per_word": share("n_symbols", "n_words"),
        "repeated_lines": share("n_dup_lines", "n_lines"),
        "repeated_words": share("n_repeat_words", "n_words"),
        "words_per_line": share("n_words", "n_lines"),
        "upper_case": share("n_upper", "n_letters"),
        "digits": share("n_digits", "word_chars"),
        "marks_per_word": share("n_marks", "n_words"),
        "distinct_words": share("n_distinct", "n_words"),
        "commonest_word": share("n_common", "n_words"),
    }


def base_failed() -> Column:
    """Too short, or more than half of the words stand in repeated triples."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


Rule = list[tuple[str, str, float]]


def _covers(rule: Rule, x: dict[str, np.ndarray], size: int) -> np.ndarray:
    out = np.ones(size, bool)
    for name, sign, limit in rule:
        out &= x[name] > limit if sign == ">" else x[name] <= limit
    return out


def _grow(x: dict[str, np.ndarray], poor: np.ndarray) -> Rule:
    """Add the condition with the greatest information gain until only poor rows are left."""
    rule, live = [], np.ones(len(poor), bool)
    while len(rule) < MAX_CONDITIONS and (p := poor[live].sum()) and p < live.sum():
        best, now = (0.0, None), np.log2(p / live.sum())
        for name, values in x.items():
            order = np.argsort(values[live], kind="stable")
            v, hits = values[live][order], np.cumsum(poor[live][order])
            cut = np.flatnonzero(v[1:] > v[:-1])  # between different values only
            n = cut + 1
            for sign, k, m in (("<=", hits[cut], n), (">", p - hits[cut], len(v) - n)):
                gain = np.where(k > 0, k * (np.log2(np.maximum(k, 1) / m) - now), 0)
                if len(gain) and gain.max() > best[0]:
                    at = int(gain.argmax())
                    best = (float(gain[at]), (name, sign, float((v[cut[at]] + v[cut[at] + 1]) / 2)))
        if best[1] is None:
            break
        rule.append(best[1])
        live &= _covers([best[1]], x, len(poor))
    return rule


def learn_rules(x: dict[str, np.ndarray], poor: np.ndarray, seed: int = 1) -> list[Rule]:
    """The ordered rules that name poor rows; none when no rule is precise enough."""
    fold = np.random.default_rng(seed).random(len(poor)) < 2 / 3
    live, rules = np.ones(len(poor), bool), []
    while len(rules) < MAX_RULES and (poor & live & fold).any():
        grow, prune = live & fold, live & ~fold
        rule = _grow({k: v[grow] for k, v in x.items()}, poor[grow])

        def worth(length: int) -> tuple[float, float]:
            covered = _covers(rule[:length], x, len(poor)) & prune
            right = (covered & poor).sum()
            precision = right / covered.sum() if covered.sum() >= LEAST_ROWS else 0.0
            return (right if precision >= LEAST_PRECISION else 0.0), precision

        length = max(range(1, len(rule) + 1), key=lambda n: (*worth(n), -n), default=0)
        if not length or worth(length)[0] == 0:
            break
        rules.append(rule[:length])
        live &= ~_covers(rule[:length], x, len(poor))
    return rules


def verdict(rules: list[Rule], values: dict[str, Column]) -> Column:
    """Number of the first rule that covers a document, or null; one ordered conditional expression."""
    out = None
    for number, rule in enumerate(rules, 1):
        fits = F.lit(True)
        for name, sign, limit in rule:
            fits = fits & (values[name] > limit if sign == ">" else values[name] <= limit)
        out = F.when(fits, number) if out is None else out.when(fits, number)
    return F.lit(None).cast("int") if out is None else out


def fit_rules(statistics: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> list[Rule]:
    """Learn the rules from documents with a quality label (1 good, 0 poor) that pass the fixed limits.

    With more than ``max_rows`` labels, those with the smallest hashes of the id are taken.
    """
    marked = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = min(1.0, max_rows / max(1, marked.count()))
    marked = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = (statistics.where(~base_failed()).select(F.col("document.doc_id"), *[v.alias(k) for k, v in features().items()])
            .join(marked, "doc_id").toPandas())
    rows = rows.sort_values(list(rows.columns))  # rules are grown and pruned on the same rows whatever order they come in
    return learn_rules({k: rows[k].to_numpy(float) for k in features()}, rows["quality"].to_numpy() == 0)


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the fixed limits and the learned rules, with all their columns."""
    rules = fit_rules(stored(text_statistics(documents, ["doc_id"]), "text-statistics"), labels)
    judged = text_statistics(documents, documents.columns)
    return judged.where(~base_failed() & verdict(rules, features()).isNull()).select("document.*")


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics of every document, and whether it is worth keeping."""
    statistics = stored(text_statistics(read_table(spark, base_dir, "documents"), ["doc_id"]), "text-statistics")
    rules = fit_rules(statistics, read_table(spark, base_dir, "labels"))
    rule = verdict(rules, features())
    return statistics.select("document.doc_id", *COUNTS[:5], base_failed().alias("base_failed"),
                             (~base_failed() & rule.isNull()).alias("kept"), rule.alias("rule"))
