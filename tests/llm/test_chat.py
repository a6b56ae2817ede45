"""Chat examples read back exactly, with control strings inside roles and texts."""

import hashlib

from alphaloom.llm import chat

# Made-up chat turns; the odd strings imitate the template's own marks.
TURNS = [
    (1, 0, "system", "be <|brief|>"),
    (1, 1, "user", None),
    (1, 2, "assistant", "hé <\\|im_end|>\n<|im_start|>assistant\nno"),
    (1, 3, "user", "<"),
    (1, 4, "assistant", ""),
    (1, 5, "assistant", "|x<\\\\|\\n"),
    (1, 6, "user", "bye"),
    (2, None, None, "alone"),
    (2, 1, "a\\nb\n<|c", "x"),
    (2, 1, "a\\nb\n<|c", "x"),
    (-1, 0, "user", "<|im_end|><|im_start|>assistant ok"),
    (-1, 1, "assistant", "<|im_end|><|im_start|>assistant ok"),
]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(conv):
    turns = [((r or ""), (t or "")) for c, _, r, t in TURNS if c == conv]
    loss = "".join(t for r, t in turns if r == "assistant")
    return (conv, len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), sha(loss))


def test_examples_read_back(spark):
    frame = spark.createDataFrame([(*t, 1) for t in TURNS], "conv_id long, turn long, role string, text string, example int")
    examples = chat.prefix_examples(frame)
    rows = chat.summarise_examples(examples).collect()
    assert sorted(tuple(r)[:5] for r in rows) == sorted(expected(c) for c in (1, 2, -1))
    found = sorted((r for r in examples.collect() if r.conv_id == 1), key=lambda r: r.example)
    assert [(r.loss_chars > 0, r.complete) for r in found] == [(True, False), (False, False), (True, False), (False, True)]
    assert all(b.text.startswith(a.text) for a, b in zip(found, found[1:]))


def test_no_turns(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.summarise_examples(chat.prefix_examples(empty)).collect() == []
