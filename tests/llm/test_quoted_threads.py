"""Conversations from hand-built messages that quote each other."""

from betlake.llm import quoted_threads

MESSAGES = [  # made-up mail
    (1, "ann", "Shall we meet?\nOn Monday"), (2, "bob", "Yes!\n> shall we  MEET?\n> On Monday"),
    (3, "cat", "No\r\n>Shall we meet?\r\n>On Monday"), (4, "ann", "> Yes!\n>> Shall we meet?\n>> On Monday\nGood."),
    (5, "dan", "Other thing"), (6, "eve", "Yes!\n> Other thing"), (7, "dan", "Fine\n> Yes!\n> > Other thing"),
    (8, "fay", "> never said\nHm"), (9, "gus", None), (10, "hal", ""), (11, "ida", "> later\nself"), (12, "jon", "later\n> self"),
    (5, "dan", "Other thing"), (None, "kim", "Yes!"), (13, "lou", "Short answer\n> Yes!")]
WANT = {  # conversation, place, parent, depth, text
    1: (1, 1, None, 0, "Shall we meet?\nOn Monday"), 2: (1, 2, 1, 1, "Yes!"), 3: (1, 3, 1, 1, "No"), 4: (1, 4, 2, 2, "Good."),
    5: (5, 1, None, 0, "Other thing"), 6: (5, 2, 5, 1, "Yes!"), 7: (5, 3, 6, 2, "Fine"), 8: (8, 1, None, 0, "Hm"), 9: (9, 1, None, 0, ""),
    10: (10, 1, None, 0, ""), 11: (11, 1, None, 0, "self"), 12: (11, 2, 11, 1, "later"), 13: (5, 4, 6, 2, "Short answer")}


def test_conversations(spark, monkeypatch):
    monkeypatch.setattr(quoted_threads, "CHUNK", 3)
    rows = spark.createDataFrame([(*m, "old") for m in MESSAGES], "message_id long, author string, text string, parent string")
    got = quoted_threads.conversations(rows)
    assert got.columns[:3] == ["message_id", "author", "text"]
    assert sorted((r.message_id, r.conversation, r.place, r.parent, r.depth, r.text) for r in got.collect()) == [(i, *w) for i, w in WANT.items()]
    assert quoted_threads.conversations(rows.limit(0)).count() == 0


def test_long_chain(spark):
    rows = [(i, f"message {i}" + (f"\n> message {i - 1}" if i else "")) for i in range(300)]
    got = quoted_threads.conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert {(r.conversation, r.place - 1, r.depth, r.text) for r in got} == {(0, i, i, f"message {i}") for i in range(300)}


def _parents(spark, messages):
    rows = spark.createDataFrame(list(messages.items()), "message_id long, text string")
    return {r.message_id: r.parent for r in quoted_threads.conversations(rows.repartition(3)).collect()}


def test_a_common_opening_joins_no_conversations(spark):
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"  # off: the few messages lie in several ranges
    was = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    mail = {}  # made-up mail: every conversation opens with the same words
    for i in range(0, 900, 3):
        mail |= {i: "Hello", i + 1: f"Answer {i}\n> Hello", i + 2: f"Thanks\n> Answer {i}\n>> Hello"}
    mail |= {i: f"filler {i}" for i in range(900, 1500)} | {1500: "Late\n> Answer 897\n>> Hello"}
    try:
        got = _parents(spark, mail)
    finally:
        spark.conf.set(coalesce, was)
    assert got == {i: i - 1 if i < 900 and i % 3 else None for i in range(1500)} | {1500: 898}


def test_parts_of_messages_are_found(spark):
    mail = {  # made-up mail
        1: "Hello all,\n\nthe meeting is on Monday\nin the large room.\n\nBring the plans.\n-- \nAnn", 2: "Hello all,\n\nlunch is at noon.\n-- \nBob",
        3: "Which plans?\n> Bring the plans.", 4: "Fine\n> Hello all,\n>\n> the meeting is on Monday\n> in the large room.\n>\n> Bring the plans.",
        5: "Wrapped\n> the meeting is\n> on Monday in the\n> large room.",
        6: "Both\n> lunch is at noon.\nYes.\n> the meeting is on Monday\n> in the large room.\nYes."}
    assert _parents(spark, mail) == {1: None, 2: None, 3: 1, 4: 1, 5: 1, 6: 1}


def test_a_common_line_alone_makes_no_parent(spark):
    mail = {  # made-up mail: of the third message's quotes, only the thanks occur elsewhere
        1: "Here is the report.\nThanks", 2: "Lunch?",
        3: "Sure\n> Could you send me the figures of last spring by Friday?\n> The old ones are out of date, I fear.\n> Thanks",
        4: "Welcome\n> Thanks"}
    assert _parents(spark, mail) == {1: None, 2: None, 3: None, 4: 1}
