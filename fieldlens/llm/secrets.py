"""Finding credentials in whole texts: fixed patterns and a character network.

Patterns find passwords and tokens that are assigned, access key ids and long
hexadecimal strings.  A small convolutional network reads every other long
string that mixes letters and digits, with the text around it, and reports
those that look like keys.  It is trained on findings of the patterns and on
strings drawn at random, against strings made of words and numbers; what is
neither teaches it nothing.  Its scores are calibrated, and its threshold keeps a
stated recall on keys held out from training.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "model")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
LONG_RUN = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
LEAST_VALUE, LEAST_ACCESS, LEAST_HEX = 6, 20, 24

ALPHABETS = (string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/",
             string.ascii_letters + string.digits + "-_", string.ascii_lowercase + string.digits,
             string.ascii_uppercase + string.digits, "0123456789abcdef")
# Words, host names, paths, dates and numbers: no part mixes cases or runs on.
ORDINARY = re.compile(r"[+/_.=-]*(?:(?:[A-Z]?[a-z]{1,15}[0-9]{0,4}|[0-9]+)(?:[+/_.=-]+|$))+")

AROUND, WIDTH = 16, 80  # characters of context on each side; characters read at once
TRAINING_DOCUMENTS = 20_000
RECALL = 0.98
MASK = "\0"

Span = tuple[int, str, int]  # start, kind, end


def pattern_spans(text: str) -> tuple[list[Span], list[tuple[int, int]]]:
    """Findings of the patterns, and the other long strings with letters and digits."""
    found: list[Span] = []
    lower = text.lower()
    if any(w in lower for w in ASSIGN_WORDS):
        found += [(m.start(), "assign", m.end()) for m in ASSIGN.finditer(text)
                  if len(m[2]) >= LEAST_VALUE]
    runs = []
    for run in LONG_RUN.finditer(text):
        value, at = run[0], run.start()
        runs.append((at, run.end()))
        if "AKIA" in value:
            found += [(at + m.start(), "access", at + m.end()) for m in ACCESS.finditer(value)
                      if m.end() - m.start() >= LEAST_ACCESS]
        if len(value) >= LEAST_HEX:
            found += [(at + m.start(), "hex", at + m.end()) for m in HEX.finditer(value)
                      if m.end() - m.start() >= LEAST_HEX]
    taken = sorted((s, e) for s, _, e in found)
    others = [(s, e) for s, e in runs if not any(a < e and s < b for a, b in taken)]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[1]))), others


def mixed(value: str) -> bool:
    """Whether a string holds both letters and digits, as credentials do."""
    return any(c.isdigit() for c in value) and any(c.isalpha() for c in value)


def windows(text: str, start: int, end: int, context: bool = True) -> list[np.ndarray]:
    """Codes of a string and its surroundings, in windows that cover all of it."""
    before = text[max(0, start - AROUND):start] if context else ""
    after = text[end:end + AROUND] if context else ""
    whole = before.rjust(AROUND, MASK) + text[start:end] + after.ljust(AROUND, MASK)
    step = WIDTH - 2 * AROUND
    out = []
    for at in range(0, max(1, end - start), step):
        part = whole[at:at + WIDTH].ljust(WIDTH, MASK)
        out.append(np.minimum(np.frombuffer(part.encode("utf-32-le", "surrogatepass"), "<u4"),
                              127).astype(np.uint8))
    return out


def respelled(value: str) -> str:
    """A key as long as ``value``, in an alphabet and of characters drawn by its digest."""
    digest = sha256(value.encode()).digest()
    letters = ALPHABETS[digest[-1] % len(ALPHABETS)]
    return "".join(letters[b % len(letters)] for b in (digest * (len(value) // 32 + 1))[:len(value)])


# ---------------------------------------------------------------- the network

class Network(NamedTuple):
    """Character vectors, one convolution with max pooling, and a logistic output."""

    letters: np.ndarray  # 128 x d
    filters: np.ndarray  # width * d x f
    bias: np.ndarray
    output: np.ndarray
    shift: np.ndarray
    calibration: tuple[float, float]  # slope and intercept of the log-odds
    threshold: float  # a calibrated probability; over 1 reports nothing


SPAN, DEPTH, FILTERS = 5, 8, 24


def _patches(net: Network, codes: np.ndarray) -> np.ndarray:
    x = net.letters[codes]
    return np.concatenate([x[:, k:WIDTH - SPAN + 1 + k] for k in range(SPAN)], axis=2)


def log_odds(net: Network, codes: np.ndarray) -> np.ndarray:
    """Uncalibrated output for windows of character codes."""
    out = [np.maximum((_patches(net, codes[i:i + 512]) @ net.filters).max(1) + net.bias, 0)
           @ net.output + net.shift for i in range(0, len(codes), 512)]
    return np.concatenate(out) if out else np.zeros(0, np.float32)


def probability(net: Network, codes: np.ndarray) -> np.ndarray:
    slope, shift = net.calibration
    return 1 / (1 + np.exp(-np.clip(slope * log_odds(net, codes) + shift, -50, 50)))


def _fit_logistic(score: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and intercept that turn scores into probabilities (Newton steps)."""
    x = np.stack([score, np.ones_like(score)], 1).astype(float)
    # Targets short of 0 and 1 keep the slope finite when the classes separate.
    y = np.where(label > 0, (label.sum() + 1) / (label.sum() + 2),
                 1 / ((1 - label).sum() + 2))
    w = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        w += np.linalg.solve(curve, x.T @ (y - p) - 1e-3 * w)
    return float(w[0]), float(w[1])


def train(codes: np.ndarray, label: np.ndarray, recall: float = RECALL, epochs: int = 4,
          seed: int = 0) -> Network:
    """Fit on labelled windows; a fifth is held out for calibration and threshold.

    With fewer than ten examples of either kind the network reports nothing.
    """
    draw = np.random.default_rng(seed)
    net = Network(draw.normal(0, 0.5, (128, DEPTH)).astype(np.float32),
                  draw.normal(0, 0.2, (SPAN * DEPTH, FILTERS)).astype(np.float32),
                  np.zeros(FILTERS, np.float32),
                  draw.normal(0, 0.2, FILTERS).astype(np.float32), np.zeros(1, np.float32),
                  (1.0, 0.0), 2.0)
    if min((label == 1).sum(), (label == 0).sum()) < 10:
        return net
    order = draw.permutation(len(label))
    held, used = order[:len(order) // 5], order[len(order) // 5:]
    weights = list(net[:5])
    first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
    balance = np.where(label == 1, 0.5 / (label == 1).mean(), 0.5 / (label == 0).mean())
    step = 0
    for _ in range(epochs):
        for i in range(0, len(used), 128):
            rows = draw.permutation(used)[:128] if i + 128 > len(used) else used[i:i + 128]
            now = Network(*weights, (1.0, 0.0), 2.0)
            patches = _patches(now, codes[rows])
            maps = patches @ now.filters
            where = maps.argmax(1)
            hidden = np.maximum(np.take_along_axis(maps, where[:, None], 1)[:, 0] + now.bias, 0)
            p = 1 / (1 + np.exp(-(hidden @ now.output + now.shift)))
            slip = ((p - label[rows]) * balance[rows] / len(rows)).astype(np.float32)
            back = slip[:, None] * now.output * (hidden > 0)
            chosen = np.take_along_axis(patches[:, :, :, None], where[:, None, None, :], 1)[:, 0]
            to_letters = np.zeros_like(now.letters)
            spread = (back[:, None, :] * now.filters[None]).reshape(len(rows), SPAN, DEPTH, FILTERS)
            for k in range(SPAN):
                np.add.at(to_letters, np.take_along_axis(codes[rows], where + k, 1),
                          spread[:, k].transpose(0, 2, 1))
            grads = (to_letters, np.einsum("ndf,nf->df", chosen, back), back.sum(0),
                     hidden.T @ slip, slip.sum(keepdims=True))
            step += 1
            for w, g, a, b in zip(weights, grads, first, second, strict=True):
                a += 0.1 * (g - a)
                b += 0.01 * (g * g - b)
                w -= 0.01 * (a / (1 - 0.9 ** step)) / (np.sqrt(b / (1 - 0.99 ** step)) + 1e-7)
        draw.shuffle(used)
    net = Network(*weights, (1.0, 0.0), 2.0)
    net = net._replace(calibration=_fit_logistic(log_odds(net, codes[held]), label[held]))
    p = np.sort(probability(net, codes[held])[label[held] == 1])
    # The highest threshold that keeps the recall.
    return net._replace(threshold=float(p[int((1 - recall) * len(p))]))


def training_windows(documents: DataFrame, limit: int = TRAINING_DOCUMENTS) -> DataFrame:
    """(codes, label) from at most about ``limit`` documents, drawn by a hash of doc_id.

    Findings of the kind that the network judges count as secrets, each also
    without its surroundings and respelled.  Strings of words and numbers are the
    ordinary ones; respelled in the same place they are secrets, so that the
    string itself must tell.  Other strings may be keys and are left out.
    """
    share = min(1.0, limit / max(1, documents.count()))
    drawn = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found, others = pattern_spans(text or "")
                for start, kind, end in found:
                    if kind == "assign":  # the value alone, without its name
                        start = ASSIGN.match(text, start).start(2)
                    if not (LONG_RUN.fullmatch(text, start, end) and mixed(text[start:end])):
                        continue
                    for context in (True, False):
                        rows.append((windows(text, start, end, context)[0].tobytes(), 1.0))
                    other = respelled(text[start:end])
                    rows.append((windows(other, 0, len(other), False)[0].tobytes(), 1.0))
                for start, end in others:
                    if ORDINARY.fullmatch(text, start, end):
                        rows.append((windows(text, start, end)[0].tobytes(), 0.0))
                        before = text[max(0, start - AROUND):start]
                        other = before + respelled(text[start:end]) + text[end:end + AROUND]
                        rows.append((windows(other, len(before), len(before) + end - start)[0]
                                     .tobytes(), 1.0))
            yield pd.DataFrame(rows, columns=["codes", "label"])

    return drawn.select("text").mapInPandas(examples, "codes binary, label double")


def learn(documents: DataFrame, limit: int = TRAINING_DOCUMENTS,
          examples: int = 40_000) -> Network:
    """The network for these documents, from at most ``examples`` distinct examples."""
    rows = (training_windows(documents, limit).distinct()
            .orderBy(F.xxhash64("codes"), "codes").limit(examples).toPandas())
    codes = np.frombuffer(b"".join(rows["codes"]), np.uint8).reshape(-1, WIDTH)
    return train(codes, rows["label"].to_numpy(np.float32))


# ---------------------------------------------------------------- whole texts

def find_secrets(texts: list[str | None], net: Network) -> list[list[Span]]:
    """All findings of every text, by start and kind; offsets count code points."""
    all_found, codes, owner = [], [], []
    for i, text in enumerate(texts):
        found, others = pattern_spans(text or "")
        all_found.append(found)
        for start, end in others:
            if mixed(text[start:end]):
                parts = windows(text, start, end)
                codes += parts
                owner += [(i, start, end)] * len(parts)
    if codes:
        sure = probability(net, np.stack(codes)) >= net.threshold
        for i, start, end in {o for o, s in zip(owner, sure, strict=True) if s}:
            all_found[i].append((start, "model", end))
    return [sorted(f, key=lambda x: (x[0], KINDS.index(x[1]))) for f in all_found]


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)


def scan(documents: DataFrame, net: Network) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans) of every row.

    ``spans`` lists all findings as kind:start:end; the counts and the digest
    cover those of the patterns.  Null and empty texts have none.  Repeated
    rows are scanned each; other columns are ignored.
    """
    schema = ("doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, "
              "spans string")

    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, found in zip(batch["doc_id"], find_secrets(list(batch["text"]), net),
                                  strict=True):
                base = [s for s in found if s[1] != "model"]
                kinds = [s[1] for s in base]
                rows.append((doc, *(kinds.count(k) for k in KINDS[:3]),
                             sha256(_listed(base).encode()).hexdigest(), _listed(found)))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(scanned, schema)


def masked(text: str | None, spans: list[Span]) -> str | None:
    """``text`` with every finding replaced by ``<secret>``."""
    out, at = [], 0
    for start, _, end in spans:
        if end > at:
            out += [text[at:start], "<secret>"] if start >= at else []
            at = end
    return "".join([*out, text[at:]]) if spans else text


def mask_secrets(documents: DataFrame, net: Network) -> DataFrame:
    """``documents`` with their columns, findings in ``text`` masked and ``n_chars`` renewed."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        whole = list(texts)
        return pd.Series([masked(t, f) for t, f in zip(whole, find_secrets(whole, net),
                                                       strict=True)], dtype=object)

    masked_text = documents.withColumn("text", clean("text"))
    return masked_text.withColumn("n_chars", F.char_length("text").cast("long"))


def scanned_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in the ``documents`` table, with a network trained on that table."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    return scan(documents, learn(documents))
