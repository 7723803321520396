"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.  A word's probability is
the sum over all ways to cut it into pieces, which a forward pass computes; a text's is the product
over its words.  The piece probabilities are fitted by expectation maximisation on a bounded sample of
the texts of every known language.

Words are runs of letters and the marks that belong to them, such as vowel signs, lower-cased; a word
begins with the vocabulary's word mark.  A character that the vocabulary lacks, as in most of the world's
scripts, is spelled with the vocabulary's byte pieces; a vocabulary without them has one unknown piece
for all such characters.  Texts that are null or have no letter are ``und`` with score 0,
and so is every text if no language was learned.  Repeated rows get equal results, and an empty table
gives an empty result.
"""

from __future__ import annotations

import os
from collections import Counter
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.corpus import read_table, text_batches, within_chars

MAX_PER_LANGUAGE = 500   # texts of each language that the pieces are fitted on
CHARS_PER_LANGUAGE = 4 << 20  # characters that these texts have together; none may have over a twentieth of that
LANGUAGE_BLOCK = 32      # languages that are fitted or scored at a time, which bounds the memory
HELD_OUT_OF, HELD_OUT = 4, 2
PIECE_CHARS = 8          # longer pieces of the vocabulary aren't used
WORD_CHARS = 48          # longer words are cut into stretches of this length
ROUNDS = 4
SMOOTHING = 0.1
CHAR_SCALE = 16.0        # keeps products over long words within the range of a double
KNOWN_WORDS = 400_000    # words whose probabilities a task remembers at a time
KNOWN_SCORES = 20_000_000  # fewer words, if they have more probabilities than this

WORD_MARK = "▁"
FIRST_BYTE = 0x10FE00    # private characters that stand for the vocabulary's 256 byte pieces
_WORDS = regex.compile(r"\p{L}[\p{L}\p{M}]*+")


def read_pieces(path: str | None = None) -> list[str]:
    """Pieces of letters from a sentencepiece model file; by default the 32k one in ``TOKENIZER_DIR``."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = {model.id_to_piece(i) for i in range(model.get_piece_size())}
    kept = {p for p in map(str.lower, found) if 0 < len(p) <= PIECE_CHARS and regex.fullmatch(r"[\p{L}\p{M}]*", p.removeprefix(WORD_MARK))}
    return sorted(kept | {chr(FIRST_BYTE + b) for b in range(256) if f"<0x{b:02X}>" in found})


class Spelling(dict):
    """A table for ``str.translate`` that spells characters without a piece of their own in bytes."""

    def __init__(self, pieces: list[str]) -> None:
        super().__init__((ord(p), p) for p in pieces if len(p) == 1)

    def __missing__(self, code: int) -> str:
        places = [FIRST_BYTE + b for b in chr(code).encode("utf-8", "surrogatepass")]
        self[code] = "".join(map(chr, places)) if all(p in self for p in places) else chr(code)
        return self[code]


def _hashes(codes: np.ndarray) -> np.ndarray:
    """Hash of every row's first k + 1 letters, for each k."""
    value, found = np.full(len(codes), 0x9E3779B97F4A7C15, dtype=np.uint64), []
    for k in range(codes.shape[1]):
        value = (value ^ codes[:, k].astype(np.uint64)) * np.uint64(0x100000001B3)
        value ^= value >> np.uint64(29)
        found.append(value)
    return np.array(found)


def _codes(words: list[str]) -> np.ndarray:
    """Words of one length as a table of code points."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype="<u4").reshape(len(words), -1)


@dataclass
class Model:
    languages: list[str]
    hashes: np.ndarray         # of the pieces, ascending
    share: np.ndarray          # probability of each piece (and, last, of the unknown one) in each language
    spelling: Spelling
    known: dict[str, int] = field(default_factory=dict)
    scores: np.ndarray | None = None

    def cells(self, words: list[str]) -> np.ndarray:
        """Number of the piece at every start and length, for words of one length; -1 where there's none."""
        codes = _codes(words)
        size = codes.shape[1]
        found = np.full((size, PIECE_CHARS, len(words)), -1, dtype=np.int32)
        for start in range(size):
            values = _hashes(codes[:, start:start + PIECE_CHARS])
            at = np.minimum(np.searchsorted(self.hashes, values), len(self.hashes) - 1)
            found[start, :len(values)] = np.where(self.hashes[at] == values, at, -1)
            found[start, 0] = np.where(found[start, 0] < 0, len(self.hashes), found[start, 0])
        return found

    def forward(self, cells: np.ndarray, scaled: np.ndarray) -> np.ndarray:
        """Summed probability of every prefix of each word, in each language."""
        size, _, words = cells.shape
        reached = np.zeros((size + 1, words, scaled.shape[2]))
        reached[0] = 1
        for start in range(size):
            for k in range(min(PIECE_CHARS, size - start)):
                some = np.flatnonzero(cells[start, k] >= 0)
                if len(some):
                    reached[start + k + 1, some] += reached[start, some] * scaled[k, cells[start, k, some]]
        return reached

    def scaled(self, block: slice = slice(None)) -> np.ndarray:
        return self.share[None, :, block] * (CHAR_SCALE ** np.arange(1, PIECE_CHARS + 1))[:, None, None]

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language."""
        found = np.zeros((len(words), len(self.languages)), dtype=np.float64 if len(self.languages) <= LANGUAGE_BLOCK else np.float32)
        for block in _blocks(len(self.languages)):
            scaled = self.scaled(block)
            for at, stretch in _by_length(words, self.spelling):
                total = self.forward(self.cells(stretch), scaled)[-1]
                np.add.at(found[:, block], at, np.log(total) - len(stretch[0]) * np.log(CHAR_SCALE))
        return found

    def text_scores(self, batch: list[str]) -> np.ndarray:
        """Log probability of each text in each language."""
        words = [_WORDS.findall(text.lower()) for text in batch]
        distinct = set().union(*words)
        fresh = list(distinct - self.known.keys())
        if self.scores is None or len(self.known) + len(fresh) > len(self.scores):
            fresh = list(distinct)
            self.known.clear()
            most = min(KNOWN_WORDS, KNOWN_SCORES // len(self.languages))
            self.scores = np.zeros((max(most, len(fresh)), len(self.languages)), dtype=np.float32)
        start = len(self.known)
        self.scores[start:start + len(fresh)] = self.word_scores(fresh)
        self.known.update(zip(fresh, range(start, start + len(fresh))))
        sizes = [len(w) for w in words]
        places = np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), dtype=np.int64, count=sum(sizes))
        text, found = np.repeat(np.arange(len(batch)), sizes), []
        for block in _blocks(len(self.languages)):
            of_word = self.scores[:, block][places]
            found += [np.bincount(text, of_word[:, k], len(batch)) for k in range(of_word.shape[1])]
        return np.stack(found, axis=1)

    def predict(self, batch: list[str]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability."""
        found = self.text_scores(batch)
        best = found.argmax(axis=1)
        score = 1 / np.exp(found - found.max(axis=1, keepdims=True)).sum(axis=1)
        lettered = np.array([any(map(str.isalpha, text)) for text in batch])
        return [self.languages[k] if known else "und" for k, known in zip(best, lettered)], np.where(lettered, score, 0.0)


def _blocks(languages: int) -> list[slice]:
    return [slice(at, min(at + LANGUAGE_BLOCK, languages)) for at in range(0, languages, LANGUAGE_BLOCK)]


def _by_length(words: list[str], spelling: Spelling, most: int = 1 << 14) -> list[tuple[list[int], list[str]]]:
    """Marked words, long ones in stretches, in groups of one length with their places in ``words``."""
    groups: dict[int, list[tuple[int, str]]] = {}
    for at, word in enumerate(words):
        word = WORD_MARK + word.translate(spelling)
        for start in range(0, len(word), WORD_CHARS):
            stretch = word[start:start + WORD_CHARS]
            groups.setdefault(len(stretch), []).append((at, stretch))
    return [tuple(map(list, zip(*group[i:i + most]))) for group in groups.values() for i in range(0, len(group), most)]


def train(samples: dict[str, list[str]], pieces: list[str]) -> Model:
    """Piece probabilities of each language by expectation maximisation over all segmentations."""
    languages = sorted(samples)
    counts = [Counter(w for text in samples[k] for w in _WORDS.findall(text.lower())) for k in languages]
    words = sorted(set().union(*counts))
    hashes = np.sort(np.concatenate([_hashes(_codes(group))[-1] for _, group in _groups_of(pieces)]))
    model = Model(languages, hashes, np.full((len(hashes) + 1, len(languages)), 1 / (len(hashes) + 1)), Spelling(pieces))
    groups = [(np.array([[c[words[i]] for c in counts] for i in at], dtype=np.float64), model.cells(group)) for at, group in _by_length(words, model.spelling)]
    for _ in range(ROUNDS):
        scaled, expected = model.scaled(), np.full(model.share.shape, SMOOTHING)
        for seen, cells in groups:
            size = cells.shape[0]
            before = model.forward(cells, scaled)
            after = np.zeros_like(before)
            after[size] = seen / before[size]
            for start in reversed(range(size)):
                for k in range(min(PIECE_CHARS, size - start)):
                    some = np.flatnonzero(cells[start, k] >= 0)
                    if len(some):
                        piece = cells[start, k, some]
                        rest = scaled[k, piece] * after[start + k + 1, some]
                        after[start, some] += rest
                        for j in range(len(languages)):
                            expected[:, j] += np.bincount(piece, before[start, some, j] * rest[:, j], len(expected))
        model.share = expected / expected.sum(axis=0)
    return model


def _groups_of(pieces: list[str]) -> list[tuple[int, list[str]]]:
    sizes = sorted({len(p) for p in pieces})
    return [(size, [p for p in pieces if len(p) == size]) for size in sizes]


def language_column(text: Column | str, model: Model | None) -> Column:
    """``struct<lang, score>``: the likeliest language of each text and its probability."""
    @F.arrow_udf("struct<lang:string,score:double>")
    def of(column: pa.Array) -> pa.Array:
        names, scores = [], []
        for batch in text_batches(column):
            found = model.predict(batch) if model else (["und"] * len(batch), np.zeros(len(batch)))
            names += found[0]
            scores += found[1].tolist()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return of(text)


def held_out(doc_id: Column) -> Column:
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(HELD_OUT_OF)) == HELD_OUT


def fit_on_documents(docs: DataFrame, pieces: list[str], per_language: int = MAX_PER_LANGUAGE,
                     chars_per_language: int = CHARS_PER_LANGUAGE) -> Model | None:
    """A model of every language, from at most ``per_language`` documents of each, none of them held out.

    The sample is the documents with the smallest hashed ids, so it is the same in every run.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    known = known.select("lang", "text", "doc_id", F.xxhash64("doc_id").alias("place"))
    sizes = known.groupBy("lang").agg(F.approx_count_distinct("doc_id", 0.02).alias("n")).orderBy("lang").collect()
    # Hashes are spread evenly, so that the documents up to this one are surely enough, and few more.
    enough = 1.5 * per_language + 50
    last = [(r["lang"], int(enough / r["n"] * 2**64) - 2**63 if r["n"] > enough else 2**63 - 1) for r in sizes]
    models = []
    for block in _blocks(len(last)):
        upto = docs.sparkSession.createDataFrame(last[block], "lang string, last long")
        near: dict[str, dict[tuple, set[str]]] = {}
        sample = known.join(F.broadcast(upto), "lang").where("place <= last").select("lang", "place", "doc_id", "text").distinct()
        for row in within_chars(sample, "lang", ["place", "doc_id", "text"], chars_per_language).collect():
            near.setdefault(row["lang"], {}).setdefault((row["place"], row["doc_id"]), set()).add(row["text"])
        samples = {lang: sorted(set().union(*(found[k] for k in sorted(found)[:per_language]))) for lang, found in near.items()}
        models.append(train(samples, pieces))
    if not models:
        return None
    return Model([k for m in models for k in m.languages], models[0].hashes, np.concatenate([m.share for m in models], axis=1), models[0].spelling)


def document_languages(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Language of every document, by pieces fitted on the documents that aren't held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = language_column(F.col("text"), fit_on_documents(docs, read_pieces(vocabulary)))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
