"""Parser for chat templates, which use a small subset of Jinja syntax.

``{{ expression }}``
    outputs a value
``{% if c %} ... {% elif c %} ... {% else %} ... {% endif %}``
    renders a branch conditionally
``{% for message in messages %} ... {% endfor %}``
    loops over the messages
``{% set name = expression %}``
    assigns a variable
``{% generation %} ... {% endgeneration %}``
    marks the text the model is trained to generate
``{# ... #}``
    is a comment

A ``-`` just inside a delimiter strips the whitespace on that side. Expressions support strings,
integers, ``true``, ``false``, ``none``, lists, ``a.b``, ``a[b]``, filters such as ``a | trim``,
the operators ``% + - ~ == != < <= > >= in not and or``, and ``a if c else b``. Function calls are
not supported.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported feature."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Operation:
    operation: str
    operands: tuple["Expression", ...]


@dataclass(frozen=True)
class Conditional:
    condition: "Expression"
    then: "Expression"
    otherwise: "Expression"


@dataclass(frozen=True)
class Output:
    value: "Expression"


@dataclass(frozen=True)
class Set:
    name: str
    value: "Expression"


@dataclass(frozen=True)
class If:
    condition: "Expression"
    then: "Body"
    otherwise: "Body"


@dataclass(frozen=True)
class MessageLoop:
    name: str
    body: "Body"


@dataclass(frozen=True)
class GenerationBlock:
    body: "Body"


Expression = Constant | Name | Operation | Conditional
Statement = Output | Set | If | MessageLoop | GenerationBlock
Body = tuple[Statement, ...]

_OPENING_DELIMITER_PATTERN = re.compile(r"(\{[{%#])(-?)")
_COMMENT_END_PATTERN = re.compile(r"(-?)#\}")
_TOKEN_PATTERN = re.compile(
    r"""\s*(?:(?P<trim>-?)(?P<closing>\}\}|%\})
    |(?P<token>"(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'
        |[A-Za-z_]\w*|[0-9]+|[=!<>]=|[-+~%<>=|.,()\[\]]))""",
    re.VERBOSE | re.DOTALL,
)
_CLOSING_DELIMITERS = {"{{": "}}", "{%": "%}"}
_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}
_LITERALS = {"true": True, "false": False, "none": None}
# Ordered from lowest to highest precedence.
_BINARY_PRECEDENCE_LEVELS = (
    ("==", "!=", "<", "<=", ">", ">=", "in", "not"),
    ("+", "-"),
    ("~",),
    ("%",),
)


def parse(source: str) -> Body:
    """Parse a template into a syntax tree."""
    try:
        return _parse_body(_tokenize(source))[0]
    except RecursionError:
        raise TemplateError("The template is nested too deeply") from None


def _tokenize(source: str) -> Iterator["str | _Tag"]:
    """Yield the literal text segments and tags of a template in source order."""
    pos, trim_leading = 0, False
    while True:
        opening = _OPENING_DELIMITER_PATTERN.search(source, pos)
        text = source[pos : opening.start() if opening else None]
        text = text.lstrip() if trim_leading else text
        yield text.rstrip() if opening and opening[2] else text
        if not opening:
            return
        if opening[1] == "{#":
            if not (comment_end := _COMMENT_END_PATTERN.search(source, opening.end())):
                raise TemplateError("A comment is not closed")
            pos = comment_end.end()
            trim_leading = bool(comment_end[1])
            continue
        tokens, pos = [], opening.end()
        while (token_match := _TOKEN_PATTERN.match(source, pos)) and token_match[
            "token"
        ]:
            tokens.append(token_match["token"])
            pos = token_match.end()
        if not token_match or token_match["closing"] != _CLOSING_DELIMITERS[opening[1]]:
            raise TemplateError(
                f"Expected {_CLOSING_DELIMITERS[opening[1]]} at {source[pos : pos + 20]!r}"
            )
        pos = token_match.end()
        trim_leading = bool(token_match["trim"])
        yield _Tag(tokens, is_output=opening[1] == "{{")


def _parse_body(
    tags: Iterator, *end_keywords: str
) -> tuple[Body, str | None, "_Tag | None"]:
    """Parse statements up to one of ``end_keywords`` and return ``(body, keyword, end tag)``."""
    body = []
    for tag in tags:
        if isinstance(tag, str):
            body.append(Output(Constant(tag)))
        elif tag.is_output:
            body.append(Output(tag.last_expression()))
        elif (keyword := tag.take()) in end_keywords:
            if keyword != "elif":
                tag.finish()
            return tuple(body), keyword, tag
        else:
            body.append(_parse_statement(keyword, tag, tags))
    if end_keywords:
        raise TemplateError(f"The template ends before {end_keywords[-1]}")
    return tuple(body), None, None


def _parse_statement(keyword: str, tag: "_Tag", tags: Iterator) -> Statement:
    match keyword:
        case "if":
            condition = tag.last_expression()
            then_body, end_keyword, end_tag = _parse_body(tags, "elif", "else", "endif")
            if end_keyword == "elif":
                return If(
                    condition, then_body, (_parse_statement("if", end_tag, tags),)
                )
            return If(
                condition,
                then_body,
                _parse_body(tags, "endif")[0] if end_keyword == "else" else (),
            )
        case "for":
            name = tag.name()
            tag.finish("in", "messages")
            return MessageLoop(name, _parse_body(tags, "endfor")[0])
        case "set":
            name = tag.name()
            tag.expect("=")
            return Set(name, tag.last_expression())
        case "generation":
            tag.finish()
            return GenerationBlock(_parse_body(tags, "endgeneration")[0])
    raise TemplateError(f"Unexpected statement {keyword!r}")


class _Tag:
    """Recursive descent parser for the tokens of a single tag."""

    def __init__(self, tokens: list[str], is_output: bool):
        self.is_output = is_output
        self._rest = tokens[::-1]

    def take(self) -> str:
        if not self._rest:
            raise TemplateError("A tag ends too early")
        return self._rest.pop()

    def accept(self, *tokens: str) -> str | None:
        return self._rest.pop() if self._rest and self._rest[-1] in tokens else None

    def expect(self, expected: str) -> None:
        if (actual := self.take()) != expected:
            raise TemplateError(f"Expected {expected!r} but found {actual!r}")

    def finish(self, *tokens: str) -> None:
        for token in tokens:
            self.expect(token)
        if self._rest:
            raise TemplateError(f"Unexpected {self.take()!r}")

    def name(self) -> str:
        if not (token := self.take()).isidentifier():
            raise TemplateError(f"Expected a name but found {token!r}")
        return token

    def last_expression(self) -> Expression:
        value = self._expression()
        self.finish()
        return value

    def _expression(self) -> Expression:
        value = self._disjunction()
        if not self.accept("if"):
            return value
        condition = self._disjunction()
        return Conditional(
            condition,
            value,
            self._expression() if self.accept("else") else Constant(""),
        )

    def _disjunction(self) -> Expression:
        left = self._conjunction()
        return (
            Operation("or", (left, self._disjunction())) if self.accept("or") else left
        )

    def _conjunction(self) -> Expression:
        left = self._negation()
        return (
            Operation("and", (left, self._conjunction()))
            if self.accept("and")
            else left
        )

    def _negation(self) -> Expression:
        return (
            Operation("not", (self._negation(),))
            if self.accept("not")
            else self._binary(0)
        )

    def _binary(self, level: int) -> Expression:
        if level == len(_BINARY_PRECEDENCE_LEVELS):
            return self._suffixed()
        left = self._binary(level + 1)
        while operation := self.accept(*_BINARY_PRECEDENCE_LEVELS[level]):
            if operation == "not":
                self.expect("in")
                operation = "not in"
            left = Operation(operation, (left, self._binary(level + 1)))
        return left

    def _suffixed(self) -> Expression:
        value = self._atom()
        while suffix := self.accept(".", "[", "|"):
            if suffix == ".":
                value = Operation("item", (value, Constant(self.name())))
            elif suffix == "[":
                value = Operation("item", (value, *self._list("]")))
            else:
                name = self.name()
                value = Operation(
                    f"|{name}", (value, *(self._list(")") if self.accept("(") else ()))
                )
        return value

    def _atom(self) -> Expression:
        token = self.take()
        if token[0] in "'\"":
            return Constant(
                re.sub(r"(?s)\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), token[1:-1])
            )
        if token.isdigit():
            return Constant(int(token))
        if token.lower() in _LITERALS:
            return Constant(_LITERALS[token.lower()])
        if token.isidentifier():
            return Name(token)
        if token == "[":
            return Operation("list", self._list("]"))
        if token == "-":
            return Operation("-", (Constant(0), self._atom()))
        if token != "(":
            raise TemplateError(f"Unexpected {token!r}")
        value = self._expression()
        self.expect(")")
        return value

    def _list(self, closing: str) -> tuple[Expression, ...]:
        items = []
        while not self.accept(closing):
            if items:
                self.expect(",")
            items.append(self._expression())
        return tuple(items)
