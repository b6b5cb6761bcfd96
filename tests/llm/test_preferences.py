"""Prompts and masked completions against hand-written ones."""

from __future__ import annotations

from syncweave.llm import preferences


def test_shared_turns_become_the_prompt(spark):
    # Made-up chat turns.
    start = [("system", "Be kind."), ("user", "Hi <|im_end|>")]
    good, bad = [("assistant", "Hello!"), ("user", "Bye")], [("assistant", "What?")]
    rows = [(1, start + good, start + bad), (2, start, start), (3, good, bad), (4, None, bad), (5, start, start + bad)]
    schema = "id long, chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>"
    got = {r.id: r for r in preferences.format_preferences(spark.createDataFrame(rows, schema)).collect()}
    prompt = "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user\nHi <| im_end |><|im_end|>\n"
    assert [got[i].prompt for i in (1, 2, 3, 4, 5)] == [prompt, prompt, "", "", prompt]
    assert [tuple(s) for s in got[1].chosen] == [
        ("<|im_start|>assistant\n", 0),
        ("Hello!<|im_end|>\n", 1),
        ("<|im_start|>user\n", 0),
        ("Bye<|im_end|>\n", 0),
    ]
    assert [tuple(s) for s in got[1].rejected] == [("<|im_start|>assistant\n", 0), ("What?<|im_end|>\n", 1)]
    assert (got[2].chosen, got[2].rejected, got[2].differs) == ([], [], False)
    assert got[4].chosen == [] and len(got[4].rejected) == 2
    assert got[5].shared_turns == 2 and got[5].chosen == []


def test_turns_are_ordered_and_repeats_count_once(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, None, "a"), (1, 0, None, "a"), (1, None, "user", None), (None, 0, "user", "c")]
    got = {r.id: r.turns for r in preferences.turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert [tuple(t) for t in got[1]] == [("user", "a"), ("assistant", "b"), ("user", "")]
    assert [tuple(t) for t in got[None]] == [("user", "c")]
