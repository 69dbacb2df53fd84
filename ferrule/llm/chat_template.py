"""Formatting conversations with compiled templates.

Templates are written in a small sandboxed language::

    {% for m in messages %}<|im_start|>{{ m.role | escape }}\\n
    {% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}
    {% else %}{{ m.text | escape }}{% endif %}{% endfor %}

A template is parsed into a syntax tree once, constant parts are folded, and the rest
becomes Python closures. They can reach the messages and nothing else. Rendering marks
the text inside ``generation`` blocks, on which a model is trained.
"""

from __future__ import annotations

import ast
import hashlib
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Strings that structure a formatted conversation, here or for other tokenizers.
CONTROL = ["<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]"]
_TAILS = "|".join(re.escape(c[1:]) for c in CONTROL)
_ESCAPE = re.compile(rf"([<\[])(\\*)(?={_TAILS})")
_UNESCAPE = re.compile(rf"([<\[])\\(\\*)(?={_TAILS})")

CHAT = ("{% for m in messages %}<|im_start|>{{ m.role | escape }}\n"
        "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}"
        "{% else %}{{ m.text | escape }}{% endif %}<|im_end|>\n{% endfor %}")
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.S)

Render = Callable[[dict, bool], Iterator[tuple[str, bool]]]


def escape(text: str) -> str:
    """Break control strings in a text with a backslash after their first character."""
    return _ESCAPE.sub(r"\1\2" + "\\\\", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _UNESCAPE.sub(r"\1\2", text)


FILTERS = {"escape": escape, "trim": str.strip, "upper": str.upper, "lower": str.lower}


class TemplateError(ValueError):
    """The template isn't well formed, or asks for something that isn't allowed."""


class _Constant:
    """A folded expression."""

    def __init__(self, value):
        self.value = value

    def __call__(self, names: dict):
        return self.value


def _fold(function: Callable, *parts: Callable) -> Callable:
    if all(isinstance(p, _Constant) for p in parts):
        return _Constant(function(*[p.value for p in parts]))
    return lambda names: function(*[p(names) for p in parts])


def _attribute(name: str) -> Callable:
    def get(value):
        if not isinstance(value, dict) or name not in value:
            raise TemplateError(f"no field {name!r}")
        return value[name]
    return get


def compile_expression(source: str) -> Callable[[dict], object]:
    """Closure for an expression: strings, names, fields, ``+ == != and or not`` and filters."""
    try:
        tree = ast.parse(source.strip(), mode="eval").body
    except SyntaxError as error:
        raise TemplateError(f"bad expression {source!r}") from error

    def build(node: ast.AST) -> Callable:
        match node:
            case ast.Constant(value=str() | bool() | int() as value):
                return _Constant(value)
            case ast.Name(id=name):
                return lambda names: _attribute(name)(names)
            case ast.Attribute(value=inner, attr=name):
                return _fold(_attribute(name), build(inner))
            case ast.BinOp(left=left, op=ast.Add(), right=right):
                return _fold(lambda a, b: a + b, build(left), build(right))
            case ast.BinOp(left=left, op=ast.BitOr(), right=ast.Name(id=name)) if name in FILTERS:
                return _fold(FILTERS[name], build(left))
            case ast.Compare(left=left, ops=[ast.Eq()], comparators=[right]):
                return _fold(lambda a, b: a == b, build(left), build(right))
            case ast.Compare(left=left, ops=[ast.NotEq()], comparators=[right]):
                return _fold(lambda a, b: a != b, build(left), build(right))
            case ast.UnaryOp(op=ast.Not(), operand=inner):
                return _fold(lambda a: not a, build(inner))
            case ast.BoolOp(op=ast.And(), values=values):
                return _fold(lambda *v: all(v), *map(build, values))
            case ast.BoolOp(op=ast.Or(), values=values):
                return _fold(lambda *v: any(v), *map(build, values))
        raise TemplateError(f"not allowed in a template: {source!r}")

    return build(tree)


def _parse(tokens: list[str], ends: tuple[str, ...]) -> tuple[list[tuple], str]:
    """Nodes up to one of the ``ends`` tags, and that tag."""
    nodes: list[tuple] = []
    while tokens:
        token = tokens.pop(0)
        if token.startswith("{{"):
            nodes.append(("print", compile_expression(token[2:-2])))
        elif not token.startswith("{%"):
            nodes.append(("print", _Constant(token)))
        else:
            tag = token[2:-2].strip()
            if tag in ends:
                return nodes, tag
            if loop := re.fullmatch(r"for (\w+) in (.+)", tag):
                nodes.append(("for", loop[1], compile_expression(loop[2]), _parse(tokens, ("endfor",))[0]))
            elif tag.startswith("if "):
                yes, end = _parse(tokens, ("else", "endif"))
                no = _parse(tokens, ("endif",))[0] if end == "else" else []
                nodes.append(("if", compile_expression(tag[3:]), yes, no))
            elif tag == "generation":
                nodes.append(("generation", _parse(tokens, ("endgeneration",))[0]))
            else:
                raise TemplateError(f"unexpected tag {tag!r}")
    if ends:
        raise TemplateError(f"missing {' or '.join(ends)}")
    return nodes, ""


def _folded(nodes: list[tuple]) -> list[tuple]:
    """Decide constant conditions and join neighboring constant text."""
    out: list[tuple] = []
    for node in nodes:
        if node[0] == "if" and isinstance(node[1], _Constant):
            more = _folded(node[2] if node[1].value else node[3])
        elif node[0] == "print":
            more = [node]
        else:
            more = [tuple(_folded(x) if isinstance(x, list) else x for x in node)]
        for new in more:
            if out and new[0] == out[-1][0] == "print" and isinstance(new[1], _Constant) and isinstance(out[-1][1], _Constant):
                out[-1] = ("print", _Constant(str(out[-1][1].value) + str(new[1].value)))
            else:
                out.append(new)
    return out


def _closure(nodes: list[tuple]) -> Render:
    def one(node: tuple) -> Render:
        match node:
            case ("print", value):
                def run(names, trained):
                    yield str(value(names)), trained
            case ("for", name, items, body):
                inner = _closure(body)

                def run(names, trained):
                    for item in items(names):
                        yield from inner(names | {name: item}, trained)
            case ("if", test, yes, no):
                then, other = _closure(yes), _closure(no)

                def run(names, trained):
                    yield from (then if test(names) else other)(names, trained)
            case (_, body):
                marked = _closure(body)

                def run(names, trained):
                    yield from marked(names, True)
        return run

    parts = [one(n) for n in nodes]

    def run_all(names, trained):
        for part in parts:
            yield from part(names, trained)
    return run_all


def compile_template(source: str) -> Callable[[Iterable[dict]], Iterator[tuple[str, bool]]]:
    """A function from messages to pieces of text, each marked if a model is trained on it.
    Messages are read one by one, so a conversation of any length can be streamed."""
    tokens = [t for t in re.split(r"(\{\{.*?\}\}|\{%.*?%\})", source, flags=re.S) if t]
    render = _closure(_folded(_parse(tokens, ())[0]))
    return lambda messages: render({"messages": messages}, False)


def format_conversations(turns: DataFrame, template: str = CHAT) -> DataFrame:
    """Render ``turns(conv_id, turn, role, text)``, each conversation in order of ``turn``:
    ``conv_id, turn, formatted, trained``.

    There is a row per turn, so that no conversation has to fit in a row; joined in order
    they are the conversation. ``trained`` lists the ``(start, end)`` code points in
    ``formatted`` that a model is trained on. Rows stay sorted within their partition.
    Null roles and texts are empty; ties of ``turn`` go by role and text; rows without
    conv_id form one conversation. The template must format turn by turn.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template)
        for batch in batches:
            texts, spans = [], []
            for role, text in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist()):
                parts, marks, at = [], [], 0
                for part, trained in render([{"role": role or "", "text": text or ""}]):
                    if trained and part:
                        marks.append({"start": at, "end": at + len(part)})
                    parts.append(part)
                    at += len(part)
                texts.append("".join(parts))
                spans.append(marks)
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("turn"), pa.array(texts, pa.string()),
                                              pa.array(spans, kind)], names=["conv_id", "turn", "formatted", "trained"])

    return (turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(run, "conv_id bigint, turn bigint, formatted string, trained array<struct<start:bigint,end:bigint>>"))


def read_back(formatted: DataFrame) -> DataFrame:
    """What a formatted conversation says, for checks: ``conv_id, n_turns, turns_sha256,
    loss_chars, loss_sha256, formatted_chars``.

    Takes the result of ``format_conversations`` with the ``CHAT`` template as it is. Turns
    are hashed one after the other as role, line feed, text, line feed; the text that a
    model is trained on without anything between. Both are unescaped.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, rows = None, []

        def close() -> None:
            if now:
                rows.append((now[0], now[1], now[2].hexdigest(), now[3], now[4].hexdigest(), now[5]))

        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("conv_id", "formatted", "trained"))
            for conv_id, text, trained in zip(*columns):
                if now is None or now[0] != conv_id:
                    close()
                    now = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in _TURN.findall(text):
                    now[1] += 1
                    now[2].update(f"{unescape(role)}\n{unescape(said)}\n".encode())
                for span in trained:
                    loss = unescape(text[span["start"]:span["end"]])
                    now[3] += len(loss)
                    now[4].update(loss.encode())
                now[5] += len(text)
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema=schema)
            rows.clear()
        close()
        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema=schema)

    schema = pa.schema([(n, pa.string() if "sha256" in n else pa.int64()) for n in names])
    return formatted.mapInArrow(run, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                     "loss_sha256 string, formatted_chars bigint")
