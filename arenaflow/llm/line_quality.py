"""Quality rules by labelling lines as content or boilerplate.

A linear-chain conditional random field scores every line by its shape (shares
of capitals, symbols, digits and punctuation, word lengths, repeats) and every
pair of neighbours by how often content follows content.  Viterbi decoding gives
the likeliest labelling of the whole document, and the share of its words that
lie in content lines decides whether it is kept.  Plain rules come first: very
short or repetitive documents fail whatever their lines look like.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.llm import texts

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_CONTENT_SHARE = 0.5
SAMPLE_PER_CLASS = 1500

SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, content_words long, kept boolean"
)
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\r\x0b\x0c"
N_FEATURES = len(texts.BYTE_CLASSES) + 5


@dataclass
class LineModel:
    """Weights of the field: one per line feature towards content, and a 2x2 matrix for neighbours (boilerplate first)."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(N_FEATURES))
    moves: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))


def line_features(docs: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, words per line, lines per text, and repeated lines per text."""
    counts, words, lines = texts.line_shapes(docs)
    repeated = np.zeros(len(words), bool)
    repeats = np.zeros(len(docs), np.int64)
    at = 0
    for i, doc in enumerate(docs):
        seen = set()
        for k, line in enumerate(doc.split(b"\n"), at):
            if words[k] and line in seen:
                repeated[k] = True
                repeats[i] += 1
            seen.add(line)
        at += lines[i]
    chars = np.maximum(counts.sum(1), 1)
    shares = counts / chars[:, None]
    per_word = chars / np.maximum(words, 1)
    columns = [
        np.ones(len(words)),
        repeated,
        np.minimum(per_word, 20) / 20,
        np.log1p(words) / 5,
        counts[:, 4] / np.maximum(words, 1),
    ]
    return np.column_stack([shares, *columns]), words, lines, repeats


def fit(features: list[np.ndarray], labels: np.ndarray, steps: int = 150, rate: float = 0.2, ridge: float = 1e-4) -> LineModel:
    """Maximise the conditional likelihood of line labels by gradient ascent.

    ``features`` has one array of lines for each document and ``labels`` the
    class of each document, which all its lines take.  The forward and backward
    passes run over all documents at once, position by position, longest first.
    """
    model = LineModel()
    if len(set(labels.tolist())) < 2:
        return model
    order = np.argsort([-len(f) for f in features], kind="stable")
    labels = labels[order].astype(float)
    sizes = np.array([len(features[i]) for i in order])
    longest, n = int(sizes[0]), int(sizes.sum())
    active = [int((sizes > t).sum()) for t in range(longest)]
    flat = np.concatenate([features[i] for i in order])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    rows = [starts[:k] + t for t, k in enumerate(active)]
    truth = np.repeat(labels, sizes)
    pairs = np.array([[((1 - labels) * (sizes - 1)).sum(), 0], [0, (labels * (sizes - 1)).sum()]])
    speed = [np.zeros_like(model.weights), np.zeros((2, 2))]
    for _ in range(steps):
        emit = np.zeros((n, 2))
        emit[:, 1] = flat @ model.weights
        ahead, back = np.zeros((n, 2)), np.zeros((n, 2))
        for t, row in enumerate(rows):
            ahead[row] = emit[row]
            if t:
                before = rows[t - 1][: len(row)]
                ahead[row] += np.logaddexp(*(ahead[before][:, [s]] + model.moves[s] for s in (0, 1)))
        expected = np.zeros((2, 2))
        total = np.logaddexp(*ahead[starts + sizes - 1].T)
        for t in range(longest - 1, 0, -1):
            row, before = rows[t], rows[t - 1][: active[t]]
            after = emit[row] + back[row]
            back[before] = np.logaddexp(*(after[:, [s]] + model.moves[:, s] for s in (0, 1)))
            joint = ahead[before][:, :, None] + model.moves + after[:, None, :] - total[: len(row), None, None]
            expected += np.exp(joint).sum(0)
        content = np.exp(ahead[:, 1] + back[:, 1] - np.repeat(total, sizes))
        slopes = [(truth - content) @ flat / n - ridge * model.weights, (pairs - expected) / n - 10 * ridge * model.moves]
        for value, slope, pace in zip((model.weights, model.moves), slopes, speed):
            pace *= 0.9
            pace += slope
            value += rate * 5 * pace
    return model


def decode(emissions: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The likeliest labels of one document's lines (Viterbi); a tie goes to content.

    ``emissions`` are the scores for content; boilerplate scores zero.
    """
    (bb, bc), (cb, cc) = moves.tolist()
    junk, good = 0.0, 0.0
    from_good = []
    for k, score in enumerate(emissions.tolist()):
        if k:
            to_junk, to_good = good + cb >= junk + bb, good + cc >= junk + bc
            junk, good = (good + cb if to_junk else junk + bb), (good + cc if to_good else junk + bc)
            from_good.append((to_junk, to_good))
        good += score
    label = good >= junk
    out = [label]
    for choice in reversed(from_good):
        label = choice[label]
        out.append(label)
    return np.array(out[::-1])


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of three words that occurs at least twice in the text."""
    if len(words) < 4:
        return 0
    ids: dict[bytes, int] = {}
    seq = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    pairs = seq[:-1] * len(ids) + seq[1:]
    if len(ids) > 1_000_000:
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, which, counts = np.unique(pairs[:-1] * len(ids) + seq[2:], return_inverse=True, return_counts=True)
    found = np.flatnonzero(counts[which] > 1)
    inside = np.zeros(len(words), bool)
    for step in range(3):
        inside[found + step] = True
    return int(inside.sum())


def assess(docs: list[bytes], model: LineModel) -> pd.DataFrame:
    """The measures and verdict of each text, in the columns of :data:`SCHEMA`."""
    rows = []
    for start, stop in texts.portions([len(d) for d in docs]):
        part = docs[start:stop]
        features, words, lines, repeats = line_features(part)
        scores = features @ model.weights
        at = 0
        for doc, n_lines, dup in zip(part, lines.tolist(), repeats.tolist()):
            in_doc = slice(at, at + n_lines)
            at += n_lines
            found = doc.split()
            again = repeated_words(found)
            content = int(words[in_doc][decode(scores[in_doc], model.moves)].sum())
            bare = doc.translate(None, SPACES)
            chars = len(bare.decode("utf-8", "surrogatepass"))
            failed = len(found) < MIN_WORDS or 100 * again > MAX_REPEATED_PERCENT * len(found)
            kept = not failed and content >= MIN_CONTENT_SHARE * len(found)
            symbols = len(bare) - len(bare.translate(None, SYMBOLS))
            rows.append((len(found), chars, symbols, dup, again, failed, content, kept))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in SCHEMA.split(", ")])


def train(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> LineModel:
    """Fit the field on the lines of at most ``per_class`` labelled documents of each class.

    Lines take the label of their document.  Without labels of both classes all
    weights are zero, and every line counts as content.
    """
    sample = texts.labelled_sample(docs, labels, per_class).toPandas()
    docs_of = texts.as_bytes(sample["text"])
    return fit([line_features([d])[0] for d in docs_of], sample["label"].to_numpy())


def verdict(model: LineModel, text: Column | str = "text") -> Column:
    """A struct of the measures and the verdict for each text (:data:`SCHEMA`); a null text has no words and fails."""

    @F.pandas_udf(SCHEMA)
    def judge(batch: pd.Series) -> pd.DataFrame:
        return assess(texts.as_bytes(batch), model)

    return judge(text)


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document, and whether its lines are mostly content."""
    docs = texts.read(spark, tables_dir, "documents")
    model = train(docs, texts.read(spark, tables_dir, "labels"))
    return docs.select("doc_id", verdict(model).alias("v")).select("doc_id", "v.*")
