"""Tests for chat templates. The messages and sandbox escape attempts are synthetic."""

import pytest

from repocensus.llm.template_compiler import Template
from repocensus.llm.template_syntax import (
    Operation,
    Constant,
    Name,
    Output,
    TemplateError,
)

MESSAGES = [
    {"role": "user", "content": " Hi 😀 "},
    {"role": "assistant", "content": "Hello"},
]


def in_loop(body: str) -> str:
    return f"{{% for m in messages %}}{body}{{% endfor %}}"


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        (
            "{{ m.role | capitalize }}: {{ m['content'] | trim + '\\n' }}",
            "User: Hi 😀\nAssistant: Hello\n",
        ),
        ("{{ loop.index }}/{{ loop.length }}{{ ',' if not loop.last }}", "1/2,2/2"),
        (
            "{% if m.role == 'x' %}a{% elif loop.index0 % 2 == 0 %}b{% else %}c{% endif %}",
            "bc",
        ),
        (
            "{{ m.role in ['user', 'system'] }} {{ 'u' not in m.role }} ",
            "True False False True ",
        ),
        ("{{ m.missing | default('-') ~ m.role[-1] ~ m.role[99] }}", "-r-t"),
        ("{{ m.missing and m.missing[0] or 1 + 2 - 4 }}", "-1-1"),
        ("{{ m.role | replace('s', '}}') | upper }}", "U}}ERA}}}}I}}TANT"),
        ("a \n {{- 'b' -}} \n c {#- a comment -#} d", "abcdabcd"),
        ("{% set x = 1 %}{% if loop.last %}{% set x = 2 %}{% endif %}{{ x }}", "12"),
    ],
)
def test_renders_supported_syntax(body, expected):
    assert Template(in_loop(body)).render(MESSAGES).text == expected


def test_folds_constants_eliminates_dead_branches_and_merges_literals():
    body = "{{ start }}{% if loud or 1 > 2 %}!{% else %}{{ 'a' | upper }}{% endif %} {{ m.role }}"
    template = Template(
        "{% set start = bos ~ ':' %}" + in_loop(body), {"bos": "<s>", "loud": False}
    )
    role = Operation("item", (Name("m"), Constant("role")))
    assert template.turn == (Output(Constant("<s>:A ")), Output(role))


def test_generation_markers_produce_code_point_spans():
    body = "[{% generation %}{{ m.content }}{% endgeneration %}]{% generation %}{% endgeneration %}"
    assert Template(in_loop(body)).render(MESSAGES).spans == [(1, 7), (9, 14)]


def test_chunked_rendering_matches_full_conversation():
    template = Template(
        "<" + in_loop("{{ loop.first }}{{ loop.index }}{{ loop.last }}") + ">"
    )
    chunks = [template.render(MESSAGES, offset, total=6).text for offset in (0, 2, 4)]
    assert "".join(chunks) == template.render(MESSAGES * 3).text
    assert template.render([]).text == "<>"


@pytest.mark.parametrize(
    "source",
    [
        "no loop",
        in_loop("") * 2,
        in_loop(in_loop("")),
        "{% for m in range(9) %}{% endfor %}",
        "{% for m in messages %}",
        *map(
            in_loop,
            [
                "{{ m.role",
                "{{ m.role %}",
                "{# open",
                "{% endif %}",
                "{% include 'other' %}",
                "{% generation %}{% generation %}{% endgeneration %}{% endgeneration %}",
                "{{ unknown }}",
                "{{ __import__('os') }}",
                "{{ m.role.upper() }}",
                "{{ m.role | eval }}",
                "{{ m.role | trim(1, 2) }}",
                "{{ ''.__class__ }}",
                "{{ m.role.__class__ }}",
                "{{ m }}",
                "{{ '%999999999d' % 1 }}",
                "{{ loop.index % 0 }}",
                "{% set x = m.role %}" + "{% set x = x + x %}" * 40,
                "{{ " + "(" * 5000 + "1" + ")" * 5000 + " }}",
            ],
        ),
    ],
    ids=lambda source: source[:50],
)
def test_rejects_invalid_or_unsafe_templates(source):
    with pytest.raises(TemplateError):
        Template(source).render(MESSAGES)
