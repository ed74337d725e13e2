"""A small sandboxed template language, compiled to Python closures.

    {% for turn in turns %}...{% end %}
    {% if turn.role == "assistant" %}...{% else %}...{% end %}
    {% generation %}...{% end %}        marks text that a model learns to write
    {{ turn.text | escape }}

Expressions know string literals, names, fields, ``==``, ``!=``, ``not``,
``and``, ``or`` and filters; they cannot call anything. A template is parsed
into a syntax tree, constant parts are folded, and each remaining node becomes
one closure.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

Scope = dict[str, Any]
Write = Callable[[str, bool], None]


class TemplateError(ValueError):
    """The template does not follow the language."""


@dataclass(frozen=True)
class Const:
    value: Any


@dataclass(frozen=True)
class Field:
    name: str
    fields: tuple[str, ...]


@dataclass(frozen=True)
class Apply:
    """A filter or operator on its operands."""

    name: str
    operands: tuple


@dataclass(frozen=True)
class Emit:
    value: Any


@dataclass(frozen=True)
class For:
    name: str
    items: Any
    body: tuple


@dataclass(frozen=True)
class If:
    test: Any
    then: tuple
    other: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


_OPERATORS: dict[str, Callable] = {
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "not": lambda a: not a,
    "and": lambda a, b: a and b,
    "or": lambda a, b: a or b,
}
_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
_TOKEN = re.compile(r"""\s*(?:("(?:[^"\\]|\\.)*")|([A-Za-z_]\w*)|(==|!=|[.|()]))""")
_ESCAPES = {"n": "\n", "t": "\t", '"': '"', "\\": "\\"}


class _Expression:
    """Parser of one expression, loosest operator first."""

    def __init__(self, source: str, filters: Mapping[str, Callable]) -> None:
        self.filters, self.tokens, at = filters, [], 0
        source = source.rstrip()
        while at < len(source):
            match = _TOKEN.match(source, at)
            if not match:
                raise TemplateError(f"unexpected text in expression: {source[at:]!r}")
            self.tokens.append(match.groups())
            at = match.end()

    def take(self, *wanted: str) -> str | None:
        word = self.tokens and (self.tokens[0][1] or self.tokens[0][2])
        return self.tokens.pop(0) and word if word and word in wanted else None

    def parse(self):
        value = self.either()
        if self.tokens:
            raise TemplateError("unexpected end of expression")
        return value

    def either(self):
        value = self.both()
        while self.take("or"):
            value = Apply("or", (value, self.both()))
        return value

    def both(self):
        value = self.negated()
        while self.take("and"):
            value = Apply("and", (value, self.negated()))
        return value

    def negated(self):
        if self.take("not"):
            return Apply("not", (self.negated(),))
        value = self.filtered()
        while operator := self.take("==", "!="):
            value = Apply(operator, (value, self.filtered()))
        return value

    def filtered(self):
        value = self.atom()
        while self.take("|"):
            name = self.name()
            if name not in self.filters:
                raise TemplateError(f"unknown filter {name!r}")
            value = Apply(name, (value,))
        return value

    def name(self) -> str:
        if not self.tokens or not self.tokens[0][1]:
            raise TemplateError("a name is missing")
        return self.tokens.pop(0)[1]

    def atom(self):
        if self.take("("):
            value = self.either()
            if not self.take(")"):
                raise TemplateError("a closing bracket is missing")
            return value
        if self.tokens and self.tokens[0][0]:
            literal = self.tokens.pop(0)[0][1:-1]
            return Const(re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[0]), literal))
        name, fields = self.name(), []
        while self.take("."):
            fields.append(self.name())
        return Field(name, tuple(fields))


def parse(source: str, filters: Mapping[str, Callable]) -> tuple:
    """Syntax tree of a template."""
    root: list = []
    opened: list[tuple[str, Any, list, list]] = []  # kind, head, first body, second body
    body, at = root, 0
    for tag in _TAG.finditer(source):
        if tag.start() > at:
            body.append(Emit(Const(source[at : tag.start()])))
        at = tag.end()
        if tag[1] is not None:
            body.append(Emit(_Expression(tag[1], filters).parse()))
            continue
        kind, _, rest = tag[2].strip().partition(" ")
        if kind in ("for", "if", "generation"):
            head: Any = None
            if kind == "for":
                match = re.fullmatch(r"\s*([A-Za-z_]\w*)\s+in\s+(.+)", rest, re.DOTALL)
                if not match:
                    raise TemplateError(f"not a loop: {tag[0]}")
                head = (match[1], _Expression(match[2], filters).parse())
            elif kind == "if":
                head = _Expression(rest, filters).parse()
            opened.append((kind, head, body, []))
            body = []
            opened[-1][3].append(body)
        elif kind == "else" and opened and opened[-1][0] == "if" and len(opened[-1][3]) == 1:
            body = []
            opened[-1][3].append(body)
        elif kind == "end" and opened:
            kind, head, outer, bodies = opened.pop()
            first, second = tuple(bodies[0]), tuple(bodies[1]) if len(bodies) > 1 else ()
            outer.append(For(*head, first) if kind == "for" else If(head, first, second) if kind == "if" else Generation(first))
            body = outer
        else:
            raise TemplateError(f"unexpected tag {tag[0]}")
    if opened:
        raise TemplateError(f"{{% {opened[-1][0]} %}} has no end")
    if at < len(source):
        root.append(Emit(Const(source[at:])))
    return tuple(root)


def _fold_value(node: Any, functions: Mapping[str, Callable]) -> Any:
    if isinstance(node, Apply):
        operands = tuple(_fold_value(x, functions) for x in node.operands)
        if all(isinstance(x, Const) for x in operands):
            return Const(functions[node.name](*(x.value for x in operands)))
        return Apply(node.name, operands)
    return node


def fold(nodes: tuple, functions: Mapping[str, Callable]) -> tuple:
    """Evaluate constant parts, drop branches never taken and join neighbouring texts."""
    folded: list = []
    for node in nodes:
        if isinstance(node, Emit):
            parts: tuple = (Emit(_fold_value(node.value, functions)),)
        elif isinstance(node, For):
            parts = (For(node.name, _fold_value(node.items, functions), fold(node.body, functions)),)
        elif isinstance(node, Generation):
            parts = (Generation(fold(node.body, functions)),)
        else:
            test = _fold_value(node.test, functions)
            then, other = fold(node.then, functions), fold(node.other, functions)
            parts = (then if test.value else other) if isinstance(test, Const) else (If(test, then, other),)
        for part in parts:
            if isinstance(part, Emit) and isinstance(part.value, Const):
                text = "" if part.value.value is None else str(part.value.value)
                if folded and isinstance(folded[-1], Emit) and isinstance(folded[-1].value, Const):
                    text = folded.pop().value.value + text
                part = Emit(Const(text))
            folded.append(part)
    return tuple(folded)


def _value_closure(node: Any, functions: Mapping[str, Callable]) -> Callable[[Scope], Any]:
    if isinstance(node, Const):
        return lambda scope, value=node.value: value
    if isinstance(node, Field):
        name, fields = node.name, node.fields

        def look_up(scope: Scope) -> Any:
            value = scope.get(name)
            for field in fields:
                value = value.get(field) if isinstance(value, dict) else None
            return value

        return look_up
    function, operands = functions[node.name], [_value_closure(x, functions) for x in node.operands]
    if len(operands) == 1:
        only = operands[0]
        return lambda scope: function(only(scope))
    first, second = operands
    return lambda scope: function(first(scope), second(scope))


def _closure(nodes: tuple, functions: Mapping[str, Callable], learned: bool) -> Callable[[Scope, Write], None]:
    steps = []
    for node in nodes:
        if isinstance(node, Emit):
            value = _value_closure(node.value, functions)

            def step(scope, write, value=value):
                text = value(scope)
                write("" if text is None else str(text), learned)

        elif isinstance(node, For):
            items, body = _value_closure(node.items, functions), _closure(node.body, functions, learned)

            def step(scope, write, name=node.name, items=items, body=body):
                for item in items(scope) or ():
                    body({**scope, name: item}, write)

        elif isinstance(node, If):
            test = _value_closure(node.test, functions)
            then, other = _closure(node.then, functions, learned), _closure(node.other, functions, learned)

            def step(scope, write, test=test, then=then, other=other):
                (then if test(scope) else other)(scope, write)

        else:
            step = _closure(node.body, functions, True)
        steps.append(step)

    def run(scope: Scope, write: Write) -> None:
        for step in steps:
            step(scope, write)

    return run


def compile_template(source: str, filters: Mapping[str, Callable]) -> Callable[[Scope], tuple[str, list[tuple[int, int]]]]:
    """Compile a template to a function from names to text and learned spans.

    Spans are ranges of characters inside ``generation`` tags; touching ones
    stay apart, and empty ones are kept out.
    """
    functions = {**_OPERATORS, **filters}
    run = _closure(fold(parse(source, filters), functions), functions, False)

    def render(scope: Scope) -> tuple[str, list[tuple[int, int]]]:
        parts: list[str] = []
        spans: list[tuple[int, int]] = []
        length = 0

        def write(text: str, learned: bool) -> None:
            nonlocal length
            if text:
                parts.append(text)
                if learned:
                    spans.append((length, length + len(text)))
                length += len(text)

        run(scope, write)
        return "".join(parts), spans

    return render
