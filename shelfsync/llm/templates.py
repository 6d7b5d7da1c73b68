"""A small template language for chat formats, compiled to Python closures.

    {{ expression }}                       write a value; null writes nothing
    {% if e %} … {% elif e %} … {% else %} … {% endif %}
    {% set name = e %}
    {% generation %} … {% endgeneration %} text that the model is trained to produce

Expressions have strings, whole numbers, true, false, null, names, ``a.b``, ``+``, ``==``, ``!=``,
``and``, ``or``, ``not``, brackets and the filters ``| trim``, ``| upper``, ``| lower`` and ``| escape``.
A template can reach nothing but the values it is given: there are no calls, no indexing and no Python
attributes. ``compile_template`` parses the source into a syntax tree, folds what is constant and
returns one closure, which yields pieces of text with a flag for generated text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from typing import Any, NamedTuple


class TemplateError(ValueError):
    """The template's source is not valid."""


class Const(NamedTuple):
    value: Any


class Name(NamedTuple):
    path: tuple[str, ...]


class Apply(NamedTuple):
    """A built-in operation on expressions."""

    op: str
    args: tuple


class Write(NamedTuple):
    value: Any


class Assign(NamedTuple):
    name: str
    value: Any


class Choose(NamedTuple):
    test: Any
    yes: tuple
    no: tuple


class Generated(NamedTuple):
    body: tuple


def _text(value: Any) -> str:
    if value is None:
        return ""
    return str(value).lower() if isinstance(value, bool) else str(value)


Filters = Mapping[str, Callable[[str], str]]
FILTERS: Filters = {"trim": str.strip, "upper": str.upper, "lower": str.lower}
TOKEN = re.compile(r"""\s*(?:(?P<string>'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(?P<number>\d+)|(?P<name>[A-Za-z_]\w*)|(?P<mark>==|!=|[+.|()=]))""", re.S)
ESCAPES = {"n": "\n", "t": "\t"}


class _Expression:
    """Recursive descent over the tokens of one tag; the loosest binding comes first."""

    def __init__(self, source: str, filters: Filters):
        self.filters, self.tokens, at = filters, [], 0
        source = source.rstrip()
        while at < len(source):
            m = TOKEN.match(source, at)
            if not m:
                raise TemplateError(f"unexpected {source[at:at + 20]!r}")
            self.tokens.append((m.lastgroup, m[m.lastgroup]))
            at = m.end()

    def take(self, *texts: str) -> str | None:
        if self.tokens and self.tokens[0][0] in ("name", "mark") and self.tokens[0][1] in texts:
            return self.tokens.pop(0)[1]
        return None

    def whole(self) -> Any:
        tree = self.either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r}")
        return tree

    def either(self) -> Any:
        tree = self.both()
        while self.take("or"):
            tree = Apply("or", (tree, self.both()))
        return tree

    def both(self) -> Any:
        tree = self.negated()
        while self.take("and"):
            tree = Apply("and", (tree, self.negated()))
        return tree

    def negated(self) -> Any:
        return Apply("not", (self.negated(),)) if self.take("not") else self.compared()

    def compared(self) -> Any:
        tree = self.summed()
        while op := self.take("==", "!="):
            tree = Apply(op, (tree, self.summed()))
        return tree

    def summed(self) -> Any:
        tree = self.filtered()
        while self.take("+"):
            tree = Apply("+", (tree, self.filtered()))
        return tree

    def filtered(self) -> Any:
        tree = self.single()
        while self.take("|"):
            kind, name = self.tokens.pop(0) if self.tokens else ("", "")
            if kind != "name" or name not in self.filters:
                raise TemplateError(f"unknown filter {name!r}")
            tree = Apply(name + "|", (tree,))
        return tree

    def single(self) -> Any:
        if self.take("("):
            tree = self.either()
            if not self.take(")"):
                raise TemplateError("a bracket is not closed")
            return tree
        kind, text = self.tokens.pop(0) if self.tokens else ("end", "the end")
        if kind == "string":
            return Const(re.sub(r"\\(.)", lambda m: ESCAPES.get(m[1], m[1]), text[1:-1], flags=re.S))
        if kind == "number":
            return Const(int(text))
        if kind != "name":
            raise TemplateError(f"unexpected {text!r}")
        if text in ("true", "false", "null"):
            return Const({"true": True, "false": False, "null": None}[text])
        path = [text]
        while self.take("."):
            kind, text = self.tokens.pop(0) if self.tokens else ("", "")
            if kind != "name":
                raise TemplateError("a name must follow the dot")
            path.append(text)
        return Name(tuple(path))


def parse(source: str, filters: Filters = FILTERS) -> tuple:
    """The syntax tree of a template: a tuple of statements."""
    parts = re.split(r"(\{\{.*?\}\}|\{%.*?%\})", source, flags=re.S)
    at = 0

    def block(*ends: str) -> tuple[tuple, str, str]:
        nonlocal at
        body = []
        while at < len(parts):
            part = parts[at]
            at += 1
            if part.startswith("{{") and part.endswith("}}"):
                body.append(Write(_Expression(part[2:-2], filters).whole()))
            elif part.startswith("{%") and part.endswith("%}"):
                word, _, rest = part[2:-2].strip().partition(" ")
                if word in ends:
                    return tuple(body), word, rest
                body.append(statement(word, rest))
            elif part:
                body.append(Write(Const(part)))
        if ends:
            raise TemplateError(f"{ends[-1]} is missing")
        return tuple(body), "", ""

    def choice(test: str) -> Choose:
        condition = _Expression(test, filters).whole()
        yes, word, rest = block("elif", "else", "endif")
        no = (choice(rest),) if word == "elif" else block("endif")[0] if word == "else" else ()
        return Choose(condition, yes, no)

    def statement(word: str, rest: str) -> Any:
        if word == "if":
            return choice(rest)
        if word == "generation":
            return Generated(block("endgeneration")[0])
        if word == "set" and (m := re.fullmatch(r"([A-Za-z_]\w*)\s*=(.*)", rest, re.S)):
            return Assign(m[1], _Expression(m[2], filters).whole())
        raise TemplateError(f"unknown statement {word!r}")

    return block()[0]


OPERATIONS = {
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "+": lambda a, b: a + b if isinstance(a, int) and isinstance(b, int) else _text(a) + _text(b),
    "not": lambda a: not a,
    "and": lambda a, b: a and b,
    "or": lambda a, b: a or b,
}


def _operation(op: str, filters: Filters) -> Callable:
    if op.endswith("|"):
        return lambda a, f=filters[op[:-1]]: f(_text(a))
    return OPERATIONS[op]


def fold(tree: Any, filters: Filters = FILTERS) -> Any:
    """The same tree with constant expressions computed, dead branches dropped and neighbouring texts joined."""
    match tree:
        case Apply(op, args):
            args = tuple(fold(a, filters) for a in args)
            if all(isinstance(a, Const) for a in args):
                return Const(_operation(op, filters)(*[a.value for a in args]))
            return Apply(op, args)
        case Write(value):
            value = fold(value, filters)
            return Write(Const(_text(value.value))) if isinstance(value, Const) else Write(value)
        case Assign(name, value):
            return Assign(name, fold(value, filters))
        case Generated(body):
            return Generated(fold_body(body, filters))
        case Choose(test, yes, no):
            return Choose(fold(test, filters), fold_body(yes, filters), fold_body(no, filters))
    return tree


def fold_body(body: tuple, filters: Filters = FILTERS) -> tuple:
    out: list = []
    for node in (fold(n, filters) for n in body):
        inner = (node,)
        if isinstance(node, Choose) and isinstance(node.test, Const):
            inner = node.yes if node.test.value else node.no
        for n in inner:
            if isinstance(n, Write) and isinstance(n.value, Const):
                if not n.value.value:
                    continue
                if out and isinstance(out[-1], Write) and isinstance(out[-1].value, Const):
                    out[-1] = Write(Const(out[-1].value.value + n.value.value))
                    continue
            out.append(n)
    return tuple(out)


def _value(tree: Any, filters: Filters) -> Callable[[dict], Any]:
    match tree:
        case Const(value):
            return lambda scope: value
        case Name(path):
            def look_up(scope: dict) -> Any:
                for key in path:
                    scope = scope.get(key) if isinstance(scope, dict) else None
                return scope
            return look_up
        case Apply("and" | "or" as op, (a, b)):
            first, second, stop = _value(a, filters), _value(b, filters), op == "or"
            return lambda scope: x if bool(x := first(scope)) == stop else second(scope)
        case Apply(op, (a,)):
            one, f = _value(a, filters), _operation(op, filters)
            return lambda scope: f(one(scope))
        case Apply(op, (a, b)):
            left, right, g = _value(a, filters), _value(b, filters), _operation(op, filters)
            return lambda scope: g(left(scope), right(scope))
    raise TemplateError(f"not an expression: {tree!r}")


Render = Callable[[dict], Iterator[tuple[str, bool]]]


def _body(nodes: tuple, generated: bool, filters: Filters) -> Render:
    steps = [_statement(n, generated, filters) for n in nodes]

    def run(scope: dict) -> Iterator[tuple[str, bool]]:
        for step in steps:
            yield from step(scope)
    return run


def _statement(node: Any, generated: bool, filters: Filters) -> Render:
    match node:
        case Write(value):
            get = _value(value, filters)
            return lambda scope: ((_text(get(scope)), generated),)
        case Assign(name, value):
            get = _value(value, filters)
            return lambda scope: scope.__setitem__(name, get(scope)) or ()
        case Generated(body):
            return _body(body, True, filters)
        case Choose(test, yes, no):
            holds, then, other = _value(test, filters), _body(yes, generated, filters), _body(no, generated, filters)
            return lambda scope: then(scope) if holds(scope) else other(scope)
    raise TemplateError(f"not a statement: {node!r}")


def compile_template(source: str, filters: Filters | None = None) -> Render:
    """A closure that renders the template over a dict of values; ``filters`` adds named text filters."""
    filters = {**FILTERS, **(filters or {})}
    return _body(fold_body(parse(source, filters), filters), False, filters)
