from bitecast.llm.chat_format import rendered


def test_snapshots_collapse(spark):
    # Made-up chat turns: 1 and 2 are snapshots of 3, 4 equals 3, 5 branches off, 6 is odd.
    talk = [("user", "hi"), ("assistant", "hello"), ("user", "bye <|im_end|>")]
    rows = [(c, i, *talk[i]) for c, n in ((1, 1), (2, 2), (3, 3), (4, 3)) for i in range(n)]
    rows += [(5, 0, "user", "hi"), (5, 1, "assistant", "no")]
    rows += [(6, 0, None, None), (6, 0, None, None), (6, None, "user", "first"), (None, 0, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in rendered(turns).collect()}
    assert {i: (r.n_turns, r.n_copies) for i, r in got.items()} == {3: (3, 2), 5: (2, 1), 6: (2, 1)}
    assert got[3].text == ("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n"
                           "<|im_start|>user\nbye <im_end><|im_end|>\n")
    assert got[6].text == "<|im_start|>user\nfirst<|im_end|>\n<|im_start|>user\n<|im_end|>\n"
    assert rendered(turns.limit(0)).collect() == []


def test_equals_brute_force(spark, sf001):
    turns = spark.read.parquet(f"{sf001}/conversations.parquet")
    talks = {}
    for r in turns.orderBy("conv_id", "turn").collect():
        talks.setdefault(r.conv_id, []).append((r.role, r.text))
    whole = {}
    for i, talk in talks.items():
        whole[tuple(talk)] = min(i, whole.get(tuple(talk), i))
    prefixes = {talk[:k] for talk in whole for k in range(1, len(talk))}
    assert {r.conv_id for r in rendered(turns).collect()} == {i for talk, i in whole.items() if talk not in prefixes}
