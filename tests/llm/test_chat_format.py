"""Chat formatting; all turns are made up for the tests."""

from __future__ import annotations

import json

from hypothesis import given
from hypothesis import strategies as st

from cobalake.llm.chat_format import format_records, format_turns, parse_turns, unescape

CONTROLS = ["<", "[", "\\", "|", "end|>", "<|end|>", "<|text|>", "<|start|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "ok", "\n"]
texts = st.lists(st.sampled_from(CONTROLS) | st.text(max_size=3), max_size=8).map("".join)


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "<s>", ""]), texts), max_size=4))
def test_turns_and_mask_read_back(turns):
    formatted, mask = format_turns(turns)
    assert parse_turns(formatted) == turns
    assert [unescape(formatted[m["start"] : m["end"]]) for m in mask] == [text for role, text in turns if role == "assistant"]


def test_layouts_become_the_same_turns(spark):
    records = [{"prompt": "a", "response": "b"}, {"instruction": "a", "input": "", "output": "b"}, {"instruction": "a", "output": "b"},
               {"messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": "b"}]},
               {"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}]}]
    rows = [(k, json.dumps(r), "old") for k, r in enumerate(records)] + [(10, None, ""), (11, "{", ""), (12, '{"other": 1}', ""), (13, '{"messages": []}', ""), (14, "[1]", "")]
    found = {r["id"]: r for r in format_records(spark.createDataFrame(rows, "id long, record string, layout string")).collect()}
    assert {found[k]["formatted"] for k in range(5)} == {"<|start|>user<|text|>a<|end|><|start|>assistant<|text|>b<|end|>"}
    assert [found[k]["layout"] for k in (10, 11, 12, 13, 14)] == [None, None, None, "messages", None]
    assert found[13]["formatted"] == ""
