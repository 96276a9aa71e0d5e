"""Compile a chat template into Python closures that render conversations.

The syntax tree is first simplified by constant folding, dead branch elimination and merging of
adjacent text literals. Each remaining node is compiled to one closure.

A template cannot escape its sandbox: it is never translated to Python source, and it can only apply
the operations in ``_OPERATIONS``, none of which allows attribute access. Its single loop iterates
over the messages, with no state carried between turns. Rendering is therefore linear in the
conversation length, and any range of turns can be rendered independently.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from repocensus.llm.template_syntax import (
    Operation,
    Body,
    Conditional,
    Constant,
    MessageLoop,
    Expression,
    GenerationBlock,
    If,
    Name,
    Output,
    Set,
    Statement,
    TemplateError,
    parse,
)

# Prevents a template from exhausting memory by repeatedly doubling a value.
MAX_VALUE_LENGTH = 1 << 26


def _to_text(value: object) -> str:
    if isinstance(value, tuple | dict):
        raise TemplateError("Only texts, numbers and truth values can be written")
    return "" if value is None else str(value)


def _check_value_length(length: int) -> None:
    if length > MAX_VALUE_LENGTH:
        raise TemplateError(f"A value would be longer than {MAX_VALUE_LENGTH}")


def _add(left, right):
    _check_value_length(operator.length_hint(left) + operator.length_hint(right))
    return left + right


def _replace(value, old, new) -> str:
    value = _to_text(value)
    old = _to_text(old)
    new = _to_text(new)
    _check_value_length(len(value) + value.count(old) * (len(new) - len(old)))
    return value.replace(old, new)


def _get_item(container, key):
    if isinstance(container, dict):
        return container.get(key)
    return container[key] if -len(container) <= key < len(container) else None


def _require_flat_list(*items) -> tuple:
    if any(isinstance(item, tuple | dict) for item in items):
        raise TemplateError("Lists cannot be nested")
    return items


_OPERATIONS = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda item, container: item in container,
    "not in": lambda item, container: item not in container,
    "not": operator.not_,
    "and": lambda left, right: left and right,
    "or": lambda left, right: left or right,
    "+": _add,
    "-": operator.sub,
    "%": lambda left, right: operator.index(left) % right,
    "~": lambda left, right: _add(_to_text(left), _to_text(right)),
    "item": _get_item,
    "list": _require_flat_list,
    "|capitalize": lambda value: _to_text(value).capitalize(),
    "|default": lambda value, fallback: fallback if value is None else value,
    "|length": len,
    "|lower": lambda value: _to_text(value).lower(),
    "|replace": _replace,
    "|trim": lambda value: _to_text(value).strip(),
    "|upper": lambda value: _to_text(value).upper(),
}
_EVALUATION_ERRORS = (TypeError, ZeroDivisionError)

# Maps each name in scope to a Constant if its value is known at compile time, otherwise to a Name.
SymbolTable = dict[str, Constant | Name]


@dataclass
class RenderResult:
    """Rendered text and the code point spans enclosed by generation markers."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    @property
    def text(self) -> str:
        return "".join(self.parts)


Evaluator = Callable[[dict], object]
Executor = Callable[[dict, RenderResult], None]


class Template:
    """A compiled template. ``constants`` are values it can reference, such as ``bos_token``.

    Inside the loop, ``loop`` has ``index``, ``index0``, ``first``, ``last`` and ``length``.
    """

    def __init__(
        self, source: str, constants: Mapping[str, str | int | None] | None = None
    ):
        tree = parse(source)
        loop_indices = [
            index for index, node in enumerate(tree) if isinstance(node, MessageLoop)
        ]
        if len(loop_indices) != 1:
            raise TemplateError(
                "A template needs one loop over the messages, outside any block"
            )
        loop = tree[loop_indices[0]]
        symbols = {name: Constant(value) for name, value in (constants or {}).items()}
        self.opening = fold(tree[: loop_indices[0]], symbols)
        self.turn = fold(
            loop.body, symbols | {loop.name: Name(loop.name), "loop": Name("loop")}
        )
        self.closing = fold(tree[loop_indices[0] + 1 :], symbols)
        self._message = loop.name
        self._open, self._turn, self._close = map(
            _compile_body, (self.opening, self.turn, self.closing)
        )

    def render(
        self,
        messages: Sequence[dict[str, str]],
        start_index: int = 0,
        total: int | None = None,
    ) -> RenderResult:
        """Render ``messages`` starting at ``start_index`` in a conversation of ``total`` turns."""
        total = start_index + len(messages) if total is None else total
        result, scope = RenderResult(), {}
        try:
            self._open(scope, result if start_index == 0 else RenderResult())
            for index, message in enumerate(messages, start_index):
                loop = {
                    "index": index + 1,
                    "index0": index,
                    "first": index == 0,
                    "last": index == total - 1,
                    "length": total,
                }
                self._turn(scope | {self._message: message, "loop": loop}, result)
            if start_index + len(messages) == total:
                self._close(scope, result)
        except _EVALUATION_ERRORS as error:
            raise TemplateError(str(error)) from error
        return result


def fold(body: Body, symbols: SymbolTable, in_generation: bool = False) -> Body:
    """Constant-fold ``body`` using ``symbols``, which is updated in place with any assignments."""
    folded: list[Statement] = []
    for statement in body:
        for simplified in _fold_statement(statement, symbols, in_generation):
            match folded[-1:], simplified:
                case _, Output(Constant("")):
                    pass
                case [Output(Constant(previous_text))], Output(Constant(text)):
                    folded[-1] = Output(Constant(_add(previous_text, text)))
                case _:
                    folded.append(simplified)
    return tuple(folded)


def _fold_statement(
    statement: Statement, symbols: SymbolTable, in_generation: bool
) -> Body:
    match statement:
        case Output(value):
            value = _fold_expression(value, symbols)
            return (
                Output(
                    Constant(_to_text(value.value))
                    if isinstance(value, Constant)
                    else value
                ),
            )
        case Set(name, value):
            value = _fold_expression(value, symbols)
            symbols[name] = value if isinstance(value, Constant) else Name(name)
            return (Set(name, value),)
        case If(condition, then, otherwise):
            condition = _fold_expression(condition, symbols)
            if isinstance(condition, Constant):
                return fold(
                    then if condition.value else otherwise, symbols, in_generation
                )
            then_symbols = dict(symbols)
            else_symbols = dict(symbols)
            branches = fold(then, then_symbols, in_generation), fold(
                otherwise, else_symbols, in_generation
            )
            for name in then_symbols | else_symbols:
                symbols[name] = (
                    then_symbols[name]
                    if then_symbols.get(name) is else_symbols.get(name)
                    else Name(name)
                )
            return (If(condition, *branches),)
        case GenerationBlock(body) if not in_generation:
            return (GenerationBlock(fold(body, symbols, in_generation=True)),)
    raise TemplateError("Loops and generation markers cannot be nested")


def _fold_expression(expression: Expression, symbols: SymbolTable) -> Expression:
    match expression:
        case Name(name):
            if name not in symbols:
                raise TemplateError(f"Unknown name {name!r}")
            return symbols[name]
        case Conditional(condition, then, otherwise):
            condition = _fold_expression(condition, symbols)
            if isinstance(condition, Constant):
                return _fold_expression(then if condition.value else otherwise, symbols)
            return Conditional(
                condition,
                *(_fold_expression(branch, symbols) for branch in (then, otherwise)),
            )
        case Operation(operation, operands):
            if operation not in _OPERATIONS:
                raise TemplateError(f"Unknown filter {operation[1:]!r}")
            operands = tuple(_fold_expression(operand, symbols) for operand in operands)
            if not all(isinstance(operand, Constant) for operand in operands):
                return Operation(operation, operands)
            try:
                return Constant(
                    _OPERATIONS[operation](*(operand.value for operand in operands))
                )
            except _EVALUATION_ERRORS as error:
                raise TemplateError(str(error)) from error
    return expression


def _expression(expression: Expression) -> Evaluator:
    match expression:
        case Constant(value):
            return lambda scope: value
        case Name(name):
            return lambda scope: scope.get(name)
        case Conditional(condition, then, otherwise):
            predicate, then_branch, else_branch = map(
                _expression, (condition, then, otherwise)
            )
            return lambda scope: (
                then_branch(scope) if predicate(scope) else else_branch(scope)
            )
        case Operation("and", operands):
            left, right = map(_expression, operands)
            return lambda scope: left(scope) and right(scope)
        case Operation("or", operands):
            left, right = map(_expression, operands)
            return lambda scope: left(scope) or right(scope)
        case Operation(operation, operands):
            apply = _OPERATIONS[operation]
            evaluators = list(map(_expression, operands))
            return lambda scope: apply(*[evaluate(scope) for evaluate in evaluators])


def _compile_body(body: Body) -> Executor:
    steps = list(map(_compile_statement, body))

    def run_all(scope: dict, result: RenderResult) -> None:
        for step in steps:
            step(scope, result)

    return run_all


def _compile_statement(statement: Statement) -> Executor:
    match statement:
        case Output(value):
            return _make_writer(_expression(value))
        case Set(name, value):
            evaluate = _expression(value)
            return lambda scope, result: scope.update({name: evaluate(scope)})
        case If(condition, then, otherwise):
            predicate = _expression(condition)
            then_branch = _compile_body(then)
            else_branch = _compile_body(otherwise)
            return lambda scope, result: (
                then_branch if predicate(scope) else else_branch
            )(scope, result)
        case GenerationBlock(body):
            return _make_generation_marker(_compile_body(body))


def _make_writer(evaluate: Evaluator) -> Executor:
    def write(scope: dict, result: RenderResult) -> None:
        text = _to_text(evaluate(scope))
        result.parts.append(text)
        result.length += len(text)

    return write


def _make_generation_marker(render_body: Executor) -> Executor:
    def record_span(scope: dict, result: RenderResult) -> None:
        start = result.length
        render_body(scope, result)
        if result.length > start:
            result.spans.append((start, result.length))

    return record_span
