"""Top-k search against all products, and conversations rebuilt from made-up mails."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from clickwise.llm import quotes, topk


def test_top_products_equal_all_products(spark):
    rng = random.Random(4)
    vectors = [[float(rng.randint(-9, 9)) for _ in range(6)] for _ in range(90)]
    vectors[7] = vectors[8] = vectors[3]
    rows = [*enumerate(vectors), (200, None), (201, [1.0, None]), (202, [float("nan")]), (203, [2.0])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    valid = {i: v for i, v in rows if i not in (200, 201, 202)}
    expected = set()
    for q in (i for i in valid if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(valid[q], v, strict=False)), i) for i, v in valid.items() if i != q)
        expected |= {(q, rank, i, int(-s)) for rank, (s, i) in enumerate(scores[:20], 1)}
    assert {tuple(r) for r in topk.top_inner_products(df, F.col("vec_id") % 10 == 0).collect()} == expected
    assert topk.top_inner_products(df.limit(0), F.lit(True)).collect() == []


def test_conversations_follow_quotes(spark):
    # mails made up for the test
    mails = [
        ("m1", 1, "Shall we meet\non Monday?"),
        ("m2", 2, "> Shall we meet on\n> monday?\n\nYes, gladly."),
        ("m3", 3, ">> Shall we meet on Monday?\n\n> Yes, gladly.\n\nFine."),
        ("m4", 4, "> Never written by anyone\nHello"),
        ("m5", 5, None),
        ("m2", 2, "> Shall we meet on\n> monday?\n\nYes, gladly."),
        (None, 6, "lost"),
    ]
    df = spark.createDataFrame(mails, "message_id string, sent long, text string")
    rows = {r.message_id: r for r in quotes.conversations(df).collect()}
    assert {k: (r.conversation_id, r.position, r.depth, r.parent_id, r.text) for k, r in rows.items()} == {
        "m1": ("m1", 1, 0, None, "Shall we meet\non Monday?"),
        "m2": ("m1", 2, 1, "m1", "Yes, gladly."),
        "m3": ("m1", 3, 2, "m2", "Fine."),
        "m4": ("m4", 1, 0, None, "Hello"),
        "m5": ("m5", 1, 0, None, ""),
    }
    assert quotes.conversations(df.limit(0)).collect() == []


def test_long_chains_of_replies_reach_their_first_message(spark):
    # mails made up for the test: each quotes the one before it, but one in 40 quotes nothing
    mails = [(f"m{i:03}", i, (f"> line {i - 1}\n\n" if i % 40 else "") + f"line {i}") for i in range(100)]
    df = spark.createDataFrame(mails, "message_id string, sent long, text string")
    found = {(r.message_id, r.conversation_id, r.depth, r.position) for r in quotes.conversations(df).collect()}
    assert found == {(f"m{i:03}", f"m{i // 40 * 40:03}", i % 40, i % 40 + 1) for i in range(100)}


def test_replies_to_equal_messages_stay_in_their_conversation(spark):
    # mails made up for the test: both conversations hold the same short answer
    mails = []
    for c in "ab":
        mails += [
            (f"{c}1", 1, f"Question {c}"),
            (f"{c}2", 2, f"> Question {c}\n\nYes.\n\nThanks."),
            (f"{c}3", 3, f">> Question {c}\n\n> Yes.\n>\n> Thanks.\n\nGood {c}"),
            (f"{c}4", 4, f">> Question {c}\n\n> Thanks.\n\nOnly a part {c}"),
        ]
    df = spark.createDataFrame(mails, "message_id string, sent long, text string")
    found = {r.message_id: r.parent_id for r in quotes.conversations(df).collect()}
    assert found == {f"{c}{i}": parent and f"{c}{parent}" for c in "ab" for i, parent in ((1, None), (2, 1), (3, 2), (4, 2))}


def test_top_products_can_be_counted_grouped_and_joined(spark):
    df = spark.createDataFrame([(i, [float(i % 7), 1.0]) for i in range(50)], "vec_id long, vector array<double>")
    top = topk.top_inner_products(df, F.col("vec_id") % 10 == 0, k=3)
    assert top.count() == 15
    assert {tuple(r) for r in top.groupBy("query_id").count().collect()} == {(q, 3) for q in range(0, 50, 10)}
    assert top.join(top.select("query_id", F.col("rank").alias("other")), "query_id").count() == 45
