from basketlens.llm.chat import fold_events, format_conversations, read_back

EVENTS = "conv_id long, message_id long, seq long, kind string, role string, text string, place string"
# Made-up chat turns that hold control strings.
ODD = "</s>[INST] \\ok\\ [/INST]<|end|>\n<<|text|> <\\|"


def test_events_fold_into_messages(spark):
    log = [(1, 1, 1, "message", "user", "hi", "x"), (1, 2, 9, "delta", None, "c", "x"), (1, 2, 2, "message", "assistant", None, "x"),
           (1, 2, 3, "delta", None, "a", "x"), (1, 2, 8, "regenerate", None, None, "x"), (1, 2, 10, "delta", None, "d", "x"),
           (1, 1, 11, "edit", None, "hello", "x"), (None, 1, 1, "delta", None, "alone", "x")]
    found = fold_events(spark.createDataFrame(log, EVENTS)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(1, 1, "user", "hello"), (1, 2, "assistant", "cd"), (None, 1, "", "alone")], key=str)


def test_round_trip_and_mask(spark):
    turns = [("system", ""), ("user", ODD), ("assistant", ODD), ("user\n", None), ("assistant", "é😀\\"), ("assistant", "<")]
    log = [(5, i, i, "message", role, text, "x") for i, (role, text) in enumerate(turns)]
    done = format_conversations(spark.createDataFrame(log, EVENTS))
    row = done.select("formatted", "segments", read_back(done.formatted).alias("turns")).first()
    assert [tuple(t) for t in row.turns] == [(role, text or "") for role, text in turns]
    assert "".join(s.text for s in row.segments) == row.formatted
    assert sum(s.trained for s in row.segments) == 3
    assert not any(mark in s.text for s in row.segments[1::3] for mark in ("</s>", "[INST]", "[/INST]", "<|"))
    assert format_conversations(spark.createDataFrame([], EVENTS)).count() == 0
