"""A small, sandboxed template language for chat formats, compiled to Python closures.

A template is text with ``{{ expression }}`` and the blocks ``{% for x in list %}``, ``{% if %}`` with
``{% elif %}`` and ``{% else %}``, and ``{% generation %}``, which marks text that a model learns to write.
Expressions know strings, numbers, names, ``turn.role`` lookups in dictionaries, ``==``, ``!=``, ``+``,
``not``, ``and``, ``or`` and ``value | filter``.  Nothing else can be reached: no attributes, calls or
imports.  ``compile_template`` parses the text into a tree, folds constant parts, and returns a function.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_TOKEN = re.compile(r"""\s*(?:('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(\d+)|([A-Za-z_]\w*)|(==|!=|[.+|()]))""")
_ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}


class TemplateError(ValueError):
    """The template can't be parsed or uses an unknown name."""


@dataclass(frozen=True)
class Constant:
    value: Any


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Apply:
    """An operation on expressions: lookup, filter, comparison, sum or logic."""

    function: Callable[..., Any]
    parts: tuple


@dataclass(frozen=True)
class Choice:
    """``and``, ``or``: the second part is evaluated only if the first doesn't decide."""

    stops_on: bool
    parts: tuple


@dataclass(frozen=True)
class Output:
    value: Any


@dataclass(frozen=True)
class Block:
    kind: str           # "for", "if" or "generation"
    head: Any           # the list, the condition, or nothing
    name: str | None
    body: tuple
    other: tuple = ()


def _lookup(value: Any, key: str) -> Any:
    if not isinstance(value, Mapping):
        raise TemplateError(f"{key!r} is looked up in a value that has no fields")
    return value.get(key)


def _joined(left: Any, right: Any) -> Any:
    return left + right if isinstance(left, int) and isinstance(right, int) else _text(left) + _text(right)


def _text(value: Any) -> str:
    return "" if value is None else str(value)


def fold(node: Any) -> Any:
    """The expression with operations on constants carried out."""
    if isinstance(node, Apply) and all(isinstance(p, Constant) for p in node.parts):
        return Constant(node.function(*[p.value for p in node.parts]))
    if isinstance(node, Choice) and isinstance(node.parts[0], Constant):
        return node.parts[0] if bool(node.parts[0].value) is node.stops_on else node.parts[1]
    return node


class _Expression:
    def __init__(self, source: str, filters: Mapping[str, Callable[[Any], Any]]):
        self.tokens, self.filters, at = [], filters, 0
        source = source.strip()
        while at < len(source):
            token = _TOKEN.match(source, at)
            if not token:
                raise TemplateError(f"unexpected text in an expression: {source[at:at + 20]!r}")
            self.tokens.append(next((kind, text) for kind, text in zip(("text", "number", "name", "sign"), token.groups()) if text is not None))
            at = token.end()
        self.tokens.append(("end", ""))

    def take(self, *wanted: str) -> str | None:
        if self.tokens[0][0] != "text" and self.tokens[0][1] in wanted:
            return self.tokens.pop(0)[1]
        return None

    def parse(self) -> Any:
        found = self.either()
        if self.tokens[0][0] != "end":
            raise TemplateError(f"unexpected {self.tokens[0][1]!r}")
        return found

    def either(self) -> Any:
        left = self.both()
        while self.take("or"):
            left = fold(Choice(True, (left, self.both())))
        return left

    def both(self) -> Any:
        left = self.negated()
        while self.take("and"):
            left = fold(Choice(False, (left, self.negated())))
        return left

    def negated(self) -> Any:
        if self.take("not"):
            return fold(Apply(lambda v: not v, (self.negated(),)))
        left = self.sum()
        while sign := self.take("==", "!="):
            same = sign == "=="
            left = fold(Apply(lambda a, b, same=same: (a == b) is same, (left, self.sum())))
        return left

    def sum(self) -> Any:
        left = self.filtered()
        while self.take("+"):
            left = fold(Apply(_joined, (left, self.filtered())))
        return left

    def filtered(self) -> Any:
        value = self.single()
        while sign := self.take(".", "|"):
            kind, name = self.tokens.pop(0)
            if kind != "name" or sign == "|" and name not in self.filters:
                raise TemplateError(f"unknown {'filter' if sign == '|' else 'field'} {name!r}")
            function = self.filters[name] if sign == "|" else lambda v, name=name: _lookup(v, name)
            value = fold(Apply(function, (value,)))
        return value

    def single(self) -> Any:
        kind, text = self.tokens.pop(0)
        if kind == "text":
            return Constant(re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), text[1:-1], flags=re.S))
        if kind == "number":
            return Constant(int(text))
        if kind == "name":
            return Constant({"true": True, "false": False, "none": None}[text]) if text in ("true", "false", "none") else Name(text)
        if text == "(":
            found = self.either()
            if self.take(")"):
                return found
        raise TemplateError(f"unexpected {text or 'end'!r} in an expression")


def parse(template: str, filters: Mapping[str, Callable[[Any], Any]]) -> tuple:
    """The template as a tree of outputs and blocks."""
    pieces, at = [], 0
    for tag in _TAG.finditer(template):
        pieces += [("text", template[at:tag.start()]), ("value", tag[1]) if tag[1] is not None else ("block", tag[2].strip())]
        at = tag.end()
    pieces.append(("text", template[at:]))
    pieces.reverse()

    def expression(source: str) -> Any:
        return _Expression(source, filters).parse()

    def body(*ends: str) -> tuple[tuple, str]:
        nodes: list[Any] = []
        while pieces:
            kind, source = pieces.pop()
            word, _, rest = source.partition(" ")
            if kind == "block" and word in ends:
                return joined(nodes), source
            nodes.extend(block(word, rest) if kind == "block" else [Output(Constant(source) if kind == "text" else expression(source))])
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return joined(nodes), ""

    def joined(nodes: list[Any]) -> tuple:
        """The nodes with constant text in one piece, and without empty text."""
        found: list[Any] = []
        for node in nodes:
            if isinstance(node, Output) and isinstance(node.value, Constant):
                text = _text(node.value.value)
                if found and isinstance(found[-1], Output) and isinstance(found[-1].value, Constant):
                    text = found.pop().value.value + text
                node = Output(Constant(text))
                if not text:
                    continue
            found.append(node)
        return tuple(found)

    def block(word: str, rest: str) -> tuple:
        if word == "generation":
            return (Block(word, None, None, body("endgeneration")[0]),)
        if word == "for" and (head := re.fullmatch(r"\s*([A-Za-z_]\w*)\s+in\s+(.+)", rest, re.S)):
            return (Block(word, expression(head[2]), head[1], body("endfor")[0]),)
        if word in ("if", "elif"):
            test = expression(rest)
            then, end = body("elif", "else", "endif")
            other = () if end == "endif" else body("endif")[0] if end == "else" else block("elif", end.partition(" ")[2])
            if isinstance(test, Constant):
                return then if test.value else other
            return (Block("if", test, None, then, other),)
        raise TemplateError(f"unknown block {word!r}")

    return body()[0]


def _value(node: Any) -> Callable[[dict], Any]:
    if isinstance(node, Constant):
        return lambda names: node.value
    if isinstance(node, Name):
        def named(names: dict) -> Any:
            if node.name not in names:
                raise TemplateError(f"unknown name {node.name!r}")
            return names[node.name]
        return named
    parts = [_value(p) for p in node.parts]
    if isinstance(node, Choice):
        return lambda names: first if bool(first := parts[0](names)) is node.stops_on else parts[1](names)
    return lambda names: node.function(*[p(names) for p in parts])


class _Page:
    """Text written so far and the stretches of it that are generated."""

    def __init__(self) -> None:
        self.parts, self.size, self.generated = [], 0, []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.size += len(text)


def _writer(nodes: tuple) -> Callable[[dict, _Page], None]:
    steps = [_step(node) for node in nodes]

    def run(names: dict, page: _Page) -> None:
        for step in steps:
            step(names, page)

    return run


def _step(node: Any) -> Callable[[dict, _Page], None]:
    if isinstance(node, Output):
        if isinstance(node.value, Constant):
            text = _text(node.value.value)
            return lambda names, page: page.write(text)
        value = _value(node.value)
        return lambda names, page: page.write(_text(value(names)))
    inner = _writer(node.body)
    if node.kind == "generation":
        def generation(names: dict, page: _Page) -> None:
            start = page.size
            inner(names, page)
            page.generated.append((start, page.size))
        return generation
    head = _value(node.head)
    if node.kind == "for":
        def loop(names: dict, page: _Page) -> None:
            for item in head(names) or ():
                inner(names | {node.name: item}, page)
        return loop
    other = _writer(node.other)
    return lambda names, page: (inner if head(names) else other)(names, page)


def compile_template(template: str, filters: Mapping[str, Callable[[Any], Any]]) -> Callable[..., tuple[str, list[tuple[int, int]]]]:
    """A function of the template's names that returns the text and its generated stretches."""
    write = _writer(parse(template, filters))

    def render(**names: Any) -> tuple[str, list[tuple[int, int]]]:
        page = _Page()
        write(names, page)
        return "".join(page.parts), page.generated

    return render
