"""Toxicity scores from character n-grams averaged into a linear softmax.

A passage is represented by the mean of its n-grams' vectors, and a linear softmax turns the mean into
two classes.  Vectors and softmax are learned together, so a misspelt or newly inflected insult is
recognised by the n-grams it shares with known ones.  Labels belong to whole documents while an
insult fills a few words, so a text is scored by its most toxic passage, and after a warm-up training
uses that passage too.  A logistic curve, fitted on labelled documents kept out of training, turns the
passage's score into a probability.

A null text is scored like an empty one.  Repeated rows get equal scores and an empty table gives an
empty result.  Labelled rows without a text or label are left out.  If the labels lack one of the two
classes, every score is the share of toxic labels (0 without labels).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.corpus import batches, read_table, text_batches, within_chars

MAX_PER_CLASS = 3000   # labelled documents of each class that a model is fitted on
CHARS_PER_CLASS = 32 << 20  # characters that these documents have together; none may have over a twentieth of that
HELD_OUT_OF = 5        # one document in five, by checksum of its id, is never learned from
LEAST_KEPT_OUT = 50     # labelled documents from which on some are kept out of training for the curve
PASSAGE_CHARS = 120
NGRAMS = (3, 4, 5)
BUCKET_BITS = 17
VECTOR_SIZE = 8
EPOCHS = 12
WARM_UP = 3
BATCH = 32
RATE = 0.5
DAMPING = 1e-3          # keeps n-grams that are seen once or twice from taking full steps
PRIOR_NGRAMS = 40      # added to a passage's n-gram count, so that a few n-grams alone decide little

# ASCII characters that end a word; letters, digits and all characters beyond ASCII belong to words.
_ENDS_WORD = np.array([not chr(c).isalnum() for c in range(128)])


@dataclass
class Passages:
    """Texts laid out end to end, their n-grams, and overlapping passages of each."""

    buckets: np.ndarray  # one row for each n-gram length, one column for each character
    valid: np.ndarray    # whether an n-gram of that length starts there and stays in one word
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray    # the first passage of each text


def cut_passages(batch: list[str]) -> Passages:
    joined = "".join(t.lower() + "\n" for t in batch)
    lengths = np.array([len(t.lower()) for t in batch])
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    ends_word = np.zeros(len(codes) + NGRAMS[-1], dtype=bool)
    ends_word[len(codes):] = True
    ends_word[:len(codes)] = (codes < 128) & _ENDS_WORD[np.minimum(codes, 127)]
    padded = np.where(ends_word, np.uint32(32), np.append(codes, np.full(NGRAMS[-1], 32, dtype=np.uint32))).astype(np.uint32)
    size = len(codes)
    buckets, valid = np.empty((len(NGRAMS), size), dtype=np.uint32), np.empty((len(NGRAMS), size), dtype=bool)
    value, inside = padded[:size].copy(), np.ones(size, dtype=bool)
    for k in range(1, NGRAMS[-1]):
        value *= np.uint32(0x01000193)
        value ^= padded[k:k + size]
        if k + 1 in NGRAMS:
            row = NGRAMS.index(k + 1)
            buckets[row] = (value * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
            valid[row] = inside
        inside &= ~ends_word[k:k + size]

    begins = np.cumsum(lengths + 1) - lengths - 1
    step = PASSAGE_CHARS // 2
    count = 1 + np.maximum(0, -(-(lengths - PASSAGE_CHARS) // step))
    first = np.cumsum(count) - count
    text = np.repeat(np.arange(len(batch)), count)
    ends = np.minimum(begins[text] + (np.arange(len(text)) - first[text]) * step + PASSAGE_CHARS, (begins + lengths)[text])
    return Passages(buckets, valid, np.maximum(ends - PASSAGE_CHARS, begins[text]), ends, first)


def passage_scores(cut: Passages, weight: np.ndarray) -> np.ndarray:
    """Mean weight of each passage's n-grams."""
    total, count = np.zeros(cut.buckets.shape[1] + 1), np.zeros(cut.buckets.shape[1] + 1, dtype=np.int64)
    np.cumsum(np.where(cut.valid, weight[cut.buckets], 0).sum(axis=0, dtype=np.float64), out=total[1:])
    np.cumsum(cut.valid.sum(axis=0), out=count[1:])
    return (total[cut.ends] - total[cut.starts]) / (count[cut.ends] - count[cut.starts] + PRIOR_NGRAMS)


@dataclass
class Model:
    weight: np.ndarray   # what each n-gram adds to the toxic class over the other
    slope: float
    offset: float

    def score(self, batch: list[str]) -> np.ndarray:
        """Probability of the toxic class for each text."""
        cut = cut_passages(batch)
        top = np.maximum.reduceat(passage_scores(cut, self.weight), cut.first)
        return 1 / (1 + np.exp(-np.clip(self.slope * top + self.offset, -30, 30)))


def _fit_curve(top: np.ndarray, toxic: np.ndarray, importance: np.ndarray) -> tuple[float, float]:
    """Logistic curve from passage score to probability, by Newton's method with a weak prior."""
    scale = top.std() or 1.0
    x = np.stack([top / scale, np.ones(len(top))], axis=1)
    beta, ridge = np.zeros(2), np.diag([1e-2, 1e-4]) * len(top) / 100
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (importance * (p - toxic)) + ridge @ beta
        curvature = (x * (importance * p * (1 - p))[:, None]).T @ x + ridge
        beta = beta - np.clip(np.linalg.solve(curvature, slope), -2, 2)
    return beta[0] / scale, beta[1]


def train(items: list[str], toxic: np.ndarray, toxic_share: float | None = None, seed: int = 7) -> Model:
    """Fit a model on texts and their 0/1 labels; ``toxic_share`` is the class's share in the corpus."""
    share = float(toxic.mean()) if len(toxic) else 0.0
    if share in (0.0, 1.0):
        logit = np.log((share + 1e-9) / (1 - share + 1e-9))
        return Model(np.zeros(1 << BUCKET_BITS, dtype=np.float32), 0.0, float(logit))
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.01, (1 << BUCKET_BITS, VECTOR_SIZE)).astype(np.float32)
    softmax, bias = rng.normal(0, 0.5, (VECTOR_SIZE, 2)).astype(np.float32), np.zeros(2, dtype=np.float32)
    past = np.full(1 << BUCKET_BITS, DAMPING, dtype=np.float32)
    past_softmax = 1e-3
    order = rng.permutation(len(items))
    # Too few labels to keep any out: the curve is then fitted on the documents learned from.
    kept_out, learned = (order[:len(order) // 5], order[len(order) // 5:]) if len(order) >= LEAST_KEPT_OUT else (order, order)
    for epoch in range(EPOCHS):
        weight = vectors @ (softmax[:, 1] - softmax[:, 0])
        for at in np.array_split(rng.permutation(learned), max(1, len(learned) // BATCH)):
            cut = cut_passages([items[i] for i in at])
            scores = passage_scores(cut, weight) if epoch >= WARM_UP else rng.random(len(cut.starts))
            ends = np.append(cut.first[1:], len(cut.starts))
            chosen = [a + int(np.argmax(scores[a:b])) for a, b in zip(cut.first, ends)]
            bags = [cut.buckets[:, cut.starts[c]:cut.ends[c]][cut.valid[:, cut.starts[c]:cut.ends[c]]] for c in chosen]
            sizes = np.array([len(b) for b in bags])
            grams, place = np.unique(np.concatenate(bags), return_inverse=True)
            doc = np.repeat(np.arange(len(bags)), sizes)
            if not len(grams):
                continue
            share_of = (1 / (sizes + PRIOR_NGRAMS)).astype(np.float32)
            mean = np.stack([np.bincount(doc, vectors[grams, d][place], len(bags)) for d in range(VECTOR_SIZE)], axis=1) * share_of[:, None]
            logits = mean @ softmax + bias
            p = np.exp(logits - logits.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(at)), toxic[at].astype(int)] -= 1
            pull = (p @ softmax.T) * share_of[:, None]
            slope = np.stack([np.bincount(place, pull[doc, d], len(grams)) for d in range(VECTOR_SIZE)], axis=1)
            past[grams] += (slope ** 2).mean(axis=1)
            vectors[grams] -= RATE * slope / np.sqrt(past[grams])[:, None]
            slope = mean.T @ p / len(at)
            past_softmax += float((slope ** 2).mean())
            softmax -= 0.1 * slope / np.sqrt(past_softmax)
            bias -= 0.1 * p.mean(axis=0)
    weight = (vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32)
    raw = Model(weight, 1.0, 0.0)
    top = np.concatenate([np.maximum.reduceat(passage_scores(cut, weight), cut.first)
                          for cut in map(cut_passages, batches(items[i] for i in kept_out))])
    toxic_share = share if toxic_share is None else toxic_share
    importance = np.where(toxic[kept_out] == 1, toxic_share / share, (1 - toxic_share) / (1 - share))
    raw.slope, raw.offset = _fit_curve(top, toxic[kept_out], importance)
    return raw


def score_column(text: Column | str, model: Model) -> Column:
    @F.arrow_udf("double")
    def of(column: pa.Array) -> pa.Array:
        found = [model.score(batch) for batch in text_batches(column)]
        return pa.array(np.concatenate(found) if found else np.zeros(0))

    return of(text)


def held_out(doc_id: Column) -> Column:
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(HELD_OUT_OF)) == 0


def fit_on_labels(docs: DataFrame, labels: DataFrame, max_per_class: int = MAX_PER_CLASS, chars_per_class: int = CHARS_PER_CLASS) -> Model:
    """A model from at most ``max_per_class`` labelled documents of each class, none of them held out.

    The sample is the documents with the smallest hashed ids, so it is the same in every run.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    picked = None
    for label in (0, 1):
        part = known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_per_class)
        picked = part if picked is None else picked.union(part)
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").where("text is not null").dropDuplicates(["doc_id"])
    sample = within_chars(sample.withColumn("place", F.xxhash64("doc_id")), "toxic", ["place", "doc_id"], chars_per_class)
    rows = sorted(sample.select("doc_id", "text", "toxic").collect())
    share = totals.get(1, 0) / max(1, sum(totals.values()))
    return train([r["text"] for r in rows], np.array([r["toxic"] for r in rows], dtype=np.float64), share)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, by a model fitted on the documents that aren't held out."""
    docs = read_table(spark, folder, "documents")
    model = fit_on_labels(docs, read_table(spark, folder, "labels"))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score_column(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
