"""Personal data in texts: exact patterns, and a classifier trained on votes instead of labels.

Patterns find plain e-mail addresses, IP addresses, card and phone numbers. Looser
candidates, such as ``jo (at) mail (dot) org`` or a phone number without its plus sign, are
judged by labelers that look at the pattern, at word lists and at the context. Nobody has
labelled the texts, so expectation-maximisation estimates how reliable each labeler is
from how they agree. A classifier learns the resulting odds and has the final say.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm.texts import documents, free_name, small_batches, whole_text

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # kind's place in KINDS, start, end (code points, end exclusive)

# Runs that can't begin a match are taken whole (possessively), which keeps the search linear.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
IP = re.compile(r"[0-9]++(\.[0-9]++\.[0-9]++\.[0-9]++)?")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

AT = r"(?: ?@ ?| ?[(\[{<] ?at ?[)\]}>] ?| at )"
DOT = r"(?:\.| ?[(\[{<] ?dot ?[)\]}>] ?| dot )"
LOOSE_EMAIL = re.compile(rf"(?<![\w.+-])[\w.+-]{{1,64}}+{AT}[\w-]{{1,63}}+(?:{DOT}[\w-]{{1,63}}+){{1,8}}", re.I)
LOOSE_NUMBER = re.compile(r"(?<![\w.+/-])\+?\(?[0-9](?:[ ()./_-]{0,2}[0-9]){6,18}(?![\w-])")

# Top-level domains common in mail addresses.
DOMAINS = {"com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "uk", "it", "eu", "ch", "at", "nl"}
# First digits of card numbers by the large issuers.
ISSUERS = ("4", "34", "37", "51", "52", "53", "54", "55", "6011", "65")
# Words that announce personal data, and words that announce other numbers, in four languages.
PERSONAL = re.compile(r"\b(?:e-?mail|mail|contact|contacto|kontakt|tel|phone|call|mobile|fax|telefon|téléphone|"
                      r"teléfono|appel\w*|ruf\w*|llam\w*|card|visa|karte|carte|tarjeta)\b\W*$", re.I)
OTHER = re.compile(r"\b(?:version|isbn|issn|order|invoice|page|id|no|nr|ref|seite|rechnung|pedido|facture|"
                   r"license|v)\b\W*$", re.I)

PATTERN_TYPE = "array<struct<kind: int, votes: int, shape: int>>"
LABELERS = 4
SHAPES = 7
# Log-odds to start from for a span with no mark of personal data: a rare event.
PLAIN_SHAPE = -3.0


def luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def digits_of(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def exact_spans(text: str) -> list[Span]:
    """Plain e-mail addresses, IP addresses, card numbers and phone numbers, by kind and place."""
    spans = []
    if "@" in text:
        spans += [(0, m.start(), m.end()) for m in EMAIL.finditer(text) if m[1]]
    if any(d in text for d in "0123456789"):
        spans += [(1, m.start(), m.end()) for m in IP.finditer(text) if m[1]
                  and all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split("."))]
        spans += [(2, m.start(), m.end()) for m in CARD.finditer(text)
                  if 13 <= len(d := digits_of(m[0])) <= 19 and luhn(d)]
        if "+" in text:
            spans += [(3, m.start(), m.end()) for m in PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return spans


def candidates(text: str) -> list[tuple[Span, int, int]]:
    """Looser spans, each with its labelers' votes and its shape, both packed into a number.

    A vote is 0 (no opinion), 1 (not personal) or 2 (personal), in base 3. A shape is a set of bits.
    """
    found: list[tuple[int, re.Match]] = []
    low = text.lower()
    if "@" in text or "at" in low:
        found += [(0, m) for m in LOOSE_EMAIL.finditer(text)]
    if any(d in text for d in "0123456789"):
        found += [(2 if len(digits_of(m[0])) >= 13 else 3, m) for m in LOOSE_NUMBER.finditer(text)]
    out = []
    for kind, m in found:
        span, before, digits = m[0], text[max(0, m.start() - 24):m.start()], digits_of(m[0])
        told = 2 if PERSONAL.search(before) else 1 if OTHER.search(before) else 0
        if kind == 0:
            pattern = 2 if EMAIL.fullmatch(span) else 0
            listed = 2 if re.split(r"\W+", span.lower())[-1] in DOMAINS else 1
            form = 2 if re.search(r"[\[({<@]", span) else 1
            shape = ("@" in span, listed == 2, " " not in span, span == span.lower())
        elif kind == 2:
            pattern = 2 if luhn(digits) else 1
            listed = 2 if digits.startswith(ISSUERS) else 1
            form = 2 if re.fullmatch(r"[0-9]+|[0-9]{4}(?:[ ./_-][0-9]{3,6})+", span) else 1
            shape = (luhn(digits), digits.startswith(ISSUERS), len(digits) == 16, span.isdigit())
        else:
            pattern = 2 if PHONE.fullmatch(span) and len(digits) >= 9 else 0
            listed = 1 if len(set(digits)) <= 2 or re.fullmatch(r"(?:19|20)[0-9]{2}\D.*", span) else 0
            form = 2 if re.fullmatch(r"\+?[0-9 ]*\(?[0-9]{2,4}\)?[ .-][0-9]{3}[ .-]?[0-9]{4}", span) else 1
            shape = (span[0] == "+", "(" in span, 9 <= len(digits) <= 12, span.isdigit())
        bits = (*shape, told == 2, told == 1, form == 2)
        out.append(((kind, m.start(), m.end()), pattern + 3 * listed + 9 * form + 27 * told,
                    sum(1 << i for i, b in enumerate(bits) if b)))
    return out


def vote_table(votes: np.ndarray) -> np.ndarray:
    """One column for each labeler, from packed votes."""
    return votes[:, None] // 3 ** np.arange(LABELERS) % 3


def reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Each vote pattern's probability of being personal, by expectation-maximisation.

    Estimates, for each labeler, how often it casts each vote on personal and on other spans,
    starting from the majority of the votes.
    """
    table = vote_table(votes)
    belief = np.clip(0.5 + ((table == 2).sum(1) - (table == 1).sum(1)) / (2 * LABELERS), 0.05, 0.95)
    for _ in range(rounds):
        odds = np.log((counts @ belief + 1) / (counts @ (1 - belief) + 1))
        odds = np.full(len(votes), odds)
        for j in range(LABELERS):
            yes, no = (np.bincount(table[:, j], counts * b, 3) + 1 for b in (belief, 1 - belief))
            odds += np.log(yes / yes.sum() / (no / no.sum()))[table[:, j]]
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return belief


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic weights by kind over the bits of a span's shape, with a constant."""

    weights: dict[int, np.ndarray]

    def accepts(self, kind: int, shape: int) -> bool:
        w = self.weights.get(kind)
        return w is not None and w[0] + sum(w[i + 1] for i in range(SHAPES) if shape >> i & 1) > 0


def fit_classifier(patterns: pd.DataFrame, rounds: int = 500) -> SpanClassifier:
    """Learns shapes from vote patterns; ``patterns`` has kind, votes, shape and count."""
    weights = {}
    for kind, rows in patterns.groupby("kind"):
        counts = rows["count"].to_numpy(float)
        belief = reliabilities(rows["votes"].to_numpy(), counts)
        bits = rows["shape"].to_numpy()[:, None] >> np.arange(SHAPES) & 1
        x, w = np.column_stack([np.ones(len(rows)), bits]), np.array([PLAIN_SHAPE] + [0.0] * SHAPES)
        for _ in range(rounds):
            w += 2 * (((belief - 1 / (1 + np.exp(-x @ w))) * counts) @ x / counts.sum() - 1e-4 * w)
        weights[int(kind)] = w
    return SpanClassifier(weights)


def train_classifier(docs: DataFrame, text_col: str = "text") -> SpanClassifier:
    """Fits the classifier on the candidates of all texts.

    They are counted by votes and shape, of which there are at most 4 * 81 * 128 kinds,
    however many texts there are.
    """
    small_batches(docs.sparkSession)

    @F.pandas_udf(PATTERN_TYPE)
    def seen(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": s[0], "votes": v, "shape": b} for s, v, b in candidates(x)] for x in texts],
                         dtype=object)

    counts = (docs.select(F.inline(seen(whole_text(F.col(text_col))))).groupBy("kind", "votes", "shape").count()
              .orderBy("kind", "votes", "shape"))
    return fit_classifier(counts.toPandas())


def personal_spans(text: str, classifier: SpanClassifier) -> tuple[list[Span], list[Span]]:
    """The exact spans, and those with the accepted candidates that overlap none of them."""
    exact = exact_spans(text)
    spans, taken = list(exact), sorted((a, b) for _, a, b in exact)
    starts, ends = np.array([a for a, _ in taken]), np.maximum.accumulate([b for _, b in taken] or [0])
    last = 0
    for (kind, start, end), _, shape in sorted(candidates(text), key=lambda c: c[0][1:]):
        before = int(np.searchsorted(starts, end))
        if start >= last and (not before or ends[before - 1] <= start) and classifier.accepts(kind, shape):
            spans.append((kind, start, end))
            last = end
    return sorted(exact), sorted(spans)


def listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in spans)


def redacted(text: str, spans: list[Span]) -> str:
    """The text with each span, or run of overlapping spans, replaced by its kind's name."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"<{KINDS[kind].upper()}>"]
        at = max(at, end)
    return "".join(out) + text[at:]


def text_column(make: Callable[[str], object], result: str) -> Callable[[Column], Column]:
    @F.pandas_udf(result)
    def made(texts: pd.Series) -> pd.Series:
        return pd.Series([make(x) for x in texts], dtype=object)
    return lambda text: made(whole_text(text))


def find_personal_data(docs: DataFrame, classifier: SpanClassifier, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """(id, ``exact``, ``spans``) for every row, as texts ``kind:start:end`` joined by commas.

    Places are code points with the end exclusive. ``exact`` holds what the plain patterns
    find; ``spans`` adds what the classifier accepts. A null text is empty and has none. Rows
    are judged one by one, so repeated ids do no harm. Other columns are not carried.
    """
    both = text_column(lambda x: [listed(s) for s in personal_spans(x, classifier)], "array<string>")
    return (docs.select(F.col(id_col), both(F.col(text_col)).alias("found"))
            .select(id_col, F.col("found")[0].alias("exact"), F.col("found")[1].alias("spans")))


def redact_personal_data(docs: DataFrame, classifier: SpanClassifier, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in its texts replaced by markers; null texts stay null."""
    small_batches(docs.sparkSession)
    clean = text_column(lambda x: redacted(x, personal_spans(x, classifier)[1]), "string")
    name = free_name(docs, "clean")
    return (docs.withColumn(name, F.when(F.col(text_col).isNotNull(), clean(F.col(text_col))))
            .withColumn(text_col, F.col(name)).drop(name))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's personal data: plain finds by kind, their digest, and all spans."""
    docs = documents(spark, sf_dir)
    found = find_personal_data(docs, train_classifier(docs))
    count = lambda kind: F.size(F.regexp_extract_all("exact", F.lit(f"({kind}):"), 1)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2("exact", 256).alias("base_sha256"), "spans")
