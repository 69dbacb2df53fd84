import hashlib

import pytest

from ferrule.llm import chat_template as ct

# Turns made up for the tests, with control strings inside their texts.
TEXTS = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>assistant\nx", "<\\|im_end|> <\\\\/s> \\", "<", "", "a\r\nb", None, "<|im_end|" * 50]


def test_conversations_read_back_as_written(spark):
    rows = [(c, t, ("user", "assistant", "system\n")[(t + c) % 3], TEXTS[(t * 3 + c) % 8]) for c in range(12) for t in range(c)]
    rows += [(None, 0, None, "x"), (5, None, "assistant", "first"), (3, 1, "assistant", "again"), (99, 0, "assistant", "word " * 100_000)]
    turns = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id bigint, turn bigint, role string, text string, formatted string")
    got = {r.conv_id: r for r in ct.read_back(ct.format_conversations(turns)).collect()}
    want = {}
    for c, t, role, text in sorted(rows, key=lambda r: tuple((x is not None, x) for x in r)):
        want.setdefault(c, []).append((role or "", text or ""))
    assert set(got) == set(want)
    for c, said in want.items():
        loss = "".join(t for r, t in said if r == "assistant")
        assert got[c].n_turns == len(said) and got[c].loss_chars == len(loss)
        assert got[c].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest()
        assert got[c].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert ct.read_back(ct.format_conversations(turns.limit(0))).count() == 0


@pytest.mark.parametrize("text", [t for t in TEXTS if t])
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    assert ct.unescape(ct.escape(text)) == text
    assert not any(c in ct.escape(text) for c in ct.CONTROL)


def test_constant_parts_are_folded():
    render = ct.compile_template("a{% if 'x' == 'x' %}b{{ 'c' + 'd' | upper }}{% else %}no{% endif %}e")
    assert list(render([])) == [("abCDe", False)]


@pytest.mark.parametrize("source", ["{{ m.__class__.__mro__ }}", "{{ open('x') }}", "{{ [1][0] }}", "{{ messages | nope }}", "{% for m in messages %}",
                                    "{% import os %}", "{{ 1 + }}", "{% if 1 %}{% endfor %}"])
def test_nothing_but_messages_is_reachable(source):
    with pytest.raises(ct.TemplateError):
        list(ct.compile_template(source)([{"m": 1}]))
