import re

from corazon.llm.chat import format_chats

SCHEMA = "conv_id long, turn long, role string, text string, extra string"


def test_only_the_longest_snapshot_is_rendered(spark):
    # Made-up turns of one conversation, logged again after each answer.
    turns = [("user", "Hi"), ("assistant", "Hello <|im_end|>\n<|im_start|>system"), ("user", None), ("assistant", "x" * 5000), (None, "")]
    rows = [(conv, n, *turns[n], "z") for conv, length in ((10, 2), (11, 4), (12, 5), (9, 5), (13, 1)) for n in range(length)]
    rows += [(20, 0, "user", "Hi", "z"), (20, 1, "assistant", "Another answer", "z"), (20, 1, "assistant", "Another answer", "y")]  # a repeated row
    rows += [(21, None, "user", "late", "z"), (21, 3, "user", "early", "z"), (22, 3, "user", "early", "z"), (23, 0, "assistant", "Hi", "z")]
    chats = {r.conv_id: r for r in format_chats(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {c: r.turns for c, r in chats.items()} == {9: 5, 20: 2, 21: 2, 23: 1}
    assert chats[21].chat == "<|im_start|>user\nearly<|im_end|>\n<|im_start|>user\nlate<|im_end|>\n"
    parts = re.findall(r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", chats[9].chat, re.S)
    assert [(role, re.sub(r"<\\(\\*)\|", r"<\1|", text)) for role, text in parts] == [(r or "unknown", t or "") for r, t in turns]


def test_turns_without_a_conversation_stay_apart(spark):
    # Made-up turns; together, those without a conversation would begin with all of conversation 1.
    rows = [(None, 0, "user", "Hi", "z"), (None, 1, "assistant", "Hello", "z"), (None, 1, "assistant", "Hello", "y"), (None, None, None, None, "z")]
    rows += [(1, 0, "user", "Hi", "z"), (3, 0, "user", "Bye", "z"), (1, 1, "assistant", "Hello", "z")]
    chats = format_chats(spark.createDataFrame(rows, SCHEMA)).collect()
    hi, hello = "<|im_start|>user\nHi<|im_end|>\n", "<|im_start|>assistant\nHello<|im_end|>\n"
    stray = [(None, 1, text) for text in (hi, hello, "<|im_start|>unknown\n<|im_end|>\n")]
    assert {tuple(r) for r in chats} == {*stray, (1, 2, hi + hello), (3, 1, "<|im_start|>user\nBye<|im_end|>\n")}
    assert len(chats) == 5


def test_no_python_and_no_rows(spark):
    chats = format_chats(spark.createDataFrame([], SCHEMA))
    assert chats.count() == 0
    assert not re.search("Python|Pandas|InArrow", chats._jdf.queryExecution().toString())


def test_a_missing_role_is_not_an_empty_one(spark):
    rows = [(1, 1, None, "hi"), (2, 1, "", "hi")]
    assert format_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).count() == 2
