"""Personal data in text: patterns first, then a semi-Markov conditional random field.

Patterns find e-mail and IP addresses, card numbers and international phone numbers.  Other ways of
writing personal data are found by a segment model: in every stretch of text that holds enough
digits or a spelled-out address, it scores whole candidate spans by their features (groups of digits,
separators, brackets, neighbouring words) and chooses boundaries and types together with dynamic
programming over segments of at most ``SEGMENT_TOKENS`` tokens that have the digits of a number or a
spelled-out dot.  It adds phone numbers without a country
code or with 00 before it, identity numbers and addresses such as ``ann (at) mail (dot) org``; what a
pattern found stays.

The model is trained on lines drawn from a seeded generator of number and address formats, so it
doesn't depend on the texts it is applied to.

A null or empty text holds nothing.  Repeated rows get equal results, an empty table gives an empty
result, and a column named like a result column is replaced by it.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.corpus import count_kind, joined_spans, read_table, sha256_hex, texts

PATTERN_KINDS = ["email", "ip", "card", "phone"]
# dialled_phone: an international number that starts with 00 instead of +.
MODEL_KINDS = ["local_phone", "id_number", "spelled_email", "dialled_phone"]
KINDS = PATTERN_KINDS + MODEL_KINDS
SEGMENT_TOKENS = 24
SEGMENT_DIGITS = (9, 18)  # 00 and the 15 digits of an international number, and a 0 in brackets
SEGMENT_GROUPS = 9       # of digits
TRAINING_LINES = 4000
PASSES = 4

# A run of characters that leads to no match is consumed as a whole, so that long runs are read once:
# only matches with a group are addresses.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile(r"[^0-9]+")

# Stretches that the model looks at: seven digits or more with little between them, or a spelled-out dot.
_NUMBERS = re.compile(r"(?:\(\x20?)?[0-9](?:[\x20().+/-]{0,3}[0-9]){6,}")
_SPELLED = re.compile(r"[\w.-]++(\x20?(?:\(at\)|\[at\]|\x20at\x20)\x20?[\w-]++(?:\x20?(?:\(dot\)|\[dot\]|\x20dot\x20)\x20?\w++)+)?", re.I)
_DIALLED = re.compile(r"00\x20?[1-9]")
_TOKENS = re.compile(r"[0-9]+|[^\W\d_]+|\s+|.", re.S)


def passes_luhn(digits: str) -> bool:
    """The check digit of card numbers: every second digit from the right counts double."""
    total = sum(int(d) for d in digits[::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Matches of the four patterns, by kind and then by start."""
    found = []
    if "@" in text:
        found += [("email", *m.span()) for m in _EMAIL.finditer(text) if m[1]]
    if not any(d in text for d in "0123456789"):
        return found
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split(".")))]
    found += [("card", *m.span()) for m in _CARD.finditer(text)
              if 16 <= len(digits := _DIGITS.sub("", m[0])) <= 19 and passes_luhn(digits)]
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_DIGITS.sub("", m[0])) <= 15]
    return found


def span_features(tokens: list[str], start: int, end: int, before: str, after: str) -> list[str]:
    """Features of the whole span ``tokens[start:end]``, and of the word and the character around it."""
    span = tokens[start:end]
    text = "".join(span)
    groups = "-".join(str(min(len(t), 9)) for t in span if t[0].isdigit())
    signs = "".join(sorted({"_" if t.isspace() else t for t in span if not t[0].isalnum()}))
    words = [t.lower() for t in span if t[0].isalpha()]
    path = " ".join(w if w in ("at", "dot") else "word" for w in words)
    more = [t.lower() for t in tokens[end:end + 4]]
    left = tokens[start - 1] if start else before[-1:]
    right = tokens[end] if end < len(tokens) else after[:1]
    context = re.findall(r"[^\W\d_]+", (before + "".join(tokens[:start]) if start < 8 else "".join(tokens[start - 8:start]))[-24:].lower())
    found = [f"groups {groups}", f"signs {signs}", f"groups {groups} signs {signs}", f"first {span[0] if not span[0].isalnum() else 'word' if span[0].isalpha() else 'number'}",
             f"path {path}", f"path {path} goes on {'dot' in more}", f"letters {bool(words)} digits {bool(groups)}",
             f"balanced {text.count('(') == text.count(')')}", f"word before {context[-1] if context else ''}"]
    if _DIALLED.match(text):
        size = sum(len(t) for t in span if t[0].isdigit())
        goes_on = len(more) > 1 and more[1][0].isdigit() and not _DIALLED.match("".join(more[1:]))
        found += ["dialled", f"dialled signs {signs}", f"dialled digits {size}", f"dialled goes on {goes_on}"]
    found += [f"touches {side}" for side, c in (("left", left[-1:]), ("right", right[:1])) if c.isalnum() or c in ("_", "=", "+", "#", "@", "$")]
    return found


class SegmentModel:
    """Weights of span features for each kind; text outside personal data has weight 0."""

    def __init__(self) -> None:
        self.number: dict[str, int] = {}
        self.weights = np.zeros((0, len(MODEL_KINDS)))

    def candidates(self, text: str, start: int, end: int, learn: bool = False) -> tuple[list[int], list[tuple[int, int, list[int]]]]:
        """Places of the stretch's tokens, and the spans that may be personal data with their features."""
        tokens = _TOKENS.findall(text[start:end])
        places = [start]
        for token in tokens:
            places.append(places[-1] + len(token))
        before, after, found = text[max(0, start - 24):start], text[end:end + 1], []
        for i, first in enumerate(tokens):
            if first.isspace() or first in ")].-/+":
                continue
            digits, groups, spelled = 0, 0, False
            for j in range(i + 1, min(i + SEGMENT_TOKENS, len(tokens)) + 1):
                last = tokens[j - 1]
                digits += len(last) if last[0].isdigit() else 0
                groups += last[0].isdigit()
                spelled |= last.lower() == "dot"
                if (digits > SEGMENT_DIGITS[1] or groups > SEGMENT_GROUPS) and not spelled:
                    break
                if not last[0].isalnum() or digits < SEGMENT_DIGITS[0] and not spelled:
                    continue
                names = span_features(tokens, i, j, before, after)
                if learn:
                    numbers = [self.number.setdefault(n, len(self.number)) for n in names]
                else:
                    numbers = [self.number[n] for n in names if n in self.number]
                found.append((i, j, numbers))
        return places, found

    def scores(self, spans: list[tuple[int, int, list[int]]]) -> np.ndarray:
        return np.array([self.weights[numbers].sum(axis=0) for _, _, numbers in spans]).reshape(-1, len(MODEL_KINDS))

    def best(self, text: str, start: int, end: int) -> list[tuple[str, int, int]]:
        """The segmentation with the highest total score."""
        places, spans = self.candidates(text, start, end)
        scores = self.scores(spans)
        by_end: dict[int, list[int]] = {}
        for k, (_, j, _) in enumerate(spans):
            by_end.setdefault(j, []).append(k)
        total, chosen = [0.0], [None]
        for j in range(1, len(places)):
            options = [(total[j - 1], None)] + [(total[spans[k][0]] + scores[k].max(), k) for k in by_end.get(j, ())]
            value, k = max(options, key=lambda o: o[0])
            total.append(value)
            chosen.append(k)
        found, j = [], len(places) - 1
        while j:
            k = chosen[j]
            if k is None:
                j -= 1
            else:
                i = spans[k][0]
                found.append((MODEL_KINDS[int(scores[k].argmax())], places[i], places[j]))
                j = i
        return found[::-1]

    def learn(self, size: int, spans: list[tuple[int, int, list[int]]], truth: dict[tuple[int, int], int], rate: float, past: np.ndarray) -> None:
        """One step towards the right segmentation, by the probability that the model gives each span."""
        scores = np.exp(np.clip(self.scores(spans), -30, 30))
        by_start, by_end = {}, {}
        for k, (i, j, _) in enumerate(spans):
            by_start.setdefault(i, []).append(k)
            by_end.setdefault(j, []).append(k)
        before, after = [1.0] + [0.0] * size, [0.0] * size + [1.0]
        for j in range(1, size + 1):
            before[j] = before[j - 1] + sum(before[spans[k][0]] * scores[k].sum() for k in by_end.get(j, ()))
        for i in reversed(range(size)):
            after[i] = after[i + 1] + sum(after[spans[k][1]] * scores[k].sum() for k in by_start.get(i, ()))
        for k, (i, j, numbers) in enumerate(spans):
            slope = before[i] * scores[k] * after[j] / before[size]
            if (i, j) in truth:
                slope[truth[i, j]] -= 1
            if np.abs(slope).max() > 1e-3:
                past[numbers] += slope ** 2
                self.weights[numbers] -= rate * slope / np.sqrt(past[numbers])


def dialled_number(rng: random.Random) -> str:
    """A made-up international number that starts with 00, in one of the usual groupings."""
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    country = rng.choice(["1", "7", *[rng.choice("23456789") + digits(n) for n in (1, 1, 1, 2)]])
    sign = rng.choice("   -.")
    area = rng.choice("123456789") + digits(2 if country == "1" else rng.randint(0, 5 - len(country)))
    groups = rng.choice([[4, 4], [3, 4], [3, 3], [2, 2, 2, 2], [2, 2, 2], [6], [7], [8], [3, 2, 2], [3, 3, 3]])
    if rng.random() < 0.15:
        return f"00{country}{area}{digits(sum(groups))}"
    trunk = "(0)" if sign == " " and rng.random() < 0.15 else ""
    return f"00{rng.choice(['', '', '', ' '])}{country}{sign}{trunk}{area}{sign}{sign.join(map(digits, groups))}"


def training_line(rng: random.Random) -> tuple[str, str | None, int, int]:
    """A made-up line with one piece of personal data, or with a number or phrase that is none."""
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    word = lambda: "".join(rng.choice("abcdefghilmnoprstuvw") for _ in range(rng.randint(1, 9)))
    pick = rng.random()
    kind = None
    if pick < 0.25:
        a, b, c = digits(3), digits(3), digits(4)
        kind, value = "local_phone", rng.choice([f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"({a}){b}-{c}", f"({a}) {b} {c}", f"0{a} {b}{c}", f"0{digits(2)} {digits(4)} {digits(4)}"])
    elif pick < 0.4:
        kind, value = "id_number", f"{digits(3)}-{digits(2)}-{digits(4)}"
    elif pick < 0.55:
        at, dot = rng.choice([("(at)", "(dot)"), ("[at]", "[dot]"), ("at", "dot")])
        kind, value = "spelled_email", f" {dot} ".join([f"{word()}{rng.choice(['', '.' + word()])} {at} {word()}", *[word() for _ in range(rng.randint(1, 2))]])
    elif pick < 0.7:
        kind, value = "dialled_phone", dialled_number(rng)
    else:
        value = rng.choice([
            f"{rng.randint(1900, 2099)}-{digits(2)}-{digits(2)} {digits(2)}:{digits(2)}", f"000{digits(rng.randint(6, 14))}",
            f"{rng.randint(1900, 2099)}-{digits(2)}-{digits(2)}", f"{digits(2)}/{digits(2)}/{digits(4)}", digits(rng.randint(7, 20)),
            f"{digits(4)}-{digits(4)}", f"{digits(1)}.{digits(2)}.{digits(3)}.{digits(3)}", f"{digits(3)}.{digits(3)}.{digits(3)}",
            f"{digits(4)} {digits(4)} {digits(4)} {digits(4)}", f"{digits(3)} {digits(3)} {digits(3)}",
            f"{digits(3)}-{digits(1)}-{digits(2)}-{digits(6)}-{digits(1)}", f"{word()}{digits(9)}{word()}", f"{digits(4)} {digits(4)} {digits(4)}",
            f"{digits(2)}:{digits(2)} {digits(2)}.{digits(2)}.{digits(4)}", f"{digits(1)} {digits(2)} {digits(3)} {digits(4)}"])
    left = " ".join(word() for _ in range(rng.randint(0, 3))) + rng.choice([" ", " ", " ", ": ", " call ", " no. "])
    return left + value + rng.choice([" ", ". ", ", "]) + word(), kind, len(left), len(left) + len(value)


def _stretches(text: str, taken: Iterable[tuple[int, int]] = ()) -> list[tuple[int, int]]:
    """Stretches for the model, none of which reaches into a ``taken`` place."""
    free, done = [], 0
    for start, end in sorted(taken):
        free.append((done, start))
        done = max(done, end)
    free.append((done, len(text)))
    found = [m.span() for a, b in free for m in _NUMBERS.finditer(text, a, b)]
    lower = text.lower()
    if any(dot in lower for dot in (" dot ", "(dot)", "[dot]")):
        found += [m.span() for a, b in free for m in _SPELLED.finditer(text, a, b) if m[1]]
    return found


@cache
def trained_model(lines: int = TRAINING_LINES, seed: int = 11) -> SegmentModel:
    rng, model, examples = random.Random(seed), SegmentModel(), []
    for _ in range(lines):
        text, kind, start, end = training_line(rng)
        for a, b in _stretches(text):
            places, spans = model.candidates(text, a, b, learn=True)
            truth = {(places.index(start), places.index(end)): MODEL_KINDS.index(kind)} if kind and start in places and end in places else {}
            examples.append((len(places) - 1, spans, truth))
    model.weights = np.zeros((len(model.number), len(MODEL_KINDS)))
    past = np.full(model.weights.shape, 1e-2)
    for _ in range(PASSES):
        rng.shuffle(examples)
        for example in examples:
            model.learn(*example, 0.3, past)
    return model


def find_personal_data(text: str, model: SegmentModel) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of each piece of personal data, by the order of ``KINDS`` and then by start."""
    found = pattern_spans(text)
    added = [s for start, end in _stretches(text, [(a, b) for _, a, b in found]) for s in model.best(text, start, end)]
    return sorted(found + added, key=lambda s: (KINDS.index(s[0]), s[1]))


def personal_data_column(text: Column | str) -> Column:
    """The personal data of each text, as an array of kind, start and end in code points."""
    model = trained_model()

    @F.arrow_udf("array<struct<kind:string,start:bigint,end:bigint>>")
    def of(column: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in find_personal_data(t, model)] for t in texts(column)], kind)

    return of(text)


def find_in_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the column ``personal_data``."""
    return docs.withColumn("personal_data", personal_data_column(F.col(text)))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: pieces of each pattern kind, a digest of their places, and all places."""
    found = find_in_documents(read_table(spark, folder, "documents").select("doc_id", "text"))
    by_pattern = F.filter("personal_data", lambda s: s["kind"].isin(PATTERN_KINDS))
    counts = [count_kind(F.col("personal_data"), kind).alias(f"n_{kind}") for kind in PATTERN_KINDS]
    return found.select("doc_id", *counts, sha256_hex(joined_spans(by_pattern)).alias("base_sha256"),
                        joined_spans(F.col("personal_data")).alias("spans"))
