"""Quotation linking on a made-up thread whose links are known."""

from __future__ import annotations

from marquee.llm.quotes import link_quotations

THREAD = [
    (1, 0, "How do I join two tables?\n\nThey are large."),
    (1, 1, "> How do I join\n> nothing like it\nUse join()."),
    (1, 2, "> how do I   JOIN two tables?\nDepends."),
    (1, 3, "> > They are large.\n> Depends.\nOn what?"),
    (1, 4, ">> Depends.\n> On what?\n\nThe keys.\n> > > unknown"),
    (1, 5, "Another topic"),
    (1, 6, "> Another topic\nYes"),
    (2, 1, "> Another topic\nother conversation"),
    (2, 2, None), (None, 3, "> Another topic"), (2, None, "x"), (2, 4, ""), (2, 5, "> \n>"),
]


def test_thread(spark):
    messages = spark.createDataFrame([(*m[:2], "user", m[2], 0) for m in THREAD],
                                     "conv_id long, turn int, role string, text string, hash int")
    rows = {(r.conv_id, r.turn): r for r in link_quotations(messages).collect()}
    assert len(rows) == len(THREAD)
    one = [rows[1, t] for t in range(7)]
    assert [r.reply_to for r in one] == [None, None, 0, 2, 3, None, 5]
    assert [r.thread for r in one] == [0, 1, 0, 0, 0, 5, 5]
    assert [r.depth for r in one] == [0, 0, 1, 2, 3, 0, 1]
    assert [(r.n_quotes, r.n_linked, r.deepest) for r in one] == [
        (0, 0, 0), (1, 0, 1), (1, 1, 1), (2, 2, 2), (3, 2, 3), (0, 0, 0), (1, 1, 1)]
    assert one[4].text == "The keys." and one[0].text == THREAD[0][2]
    assert rows[2, 1].reply_to is None and rows[2, 2].text == "" and rows[None, 3].thread == 3
    assert rows[2, 5].n_quotes == 0


def test_long_thread_repeated_rows_and_empty_table(spark):
    chain = [(1, 0, "line 0")] + [(1, t, f"> line {t - 1}\nline {t}") for t in range(1, 40)]
    schema = "conv_id long, turn int, text string"
    messages = spark.createDataFrame(chain + chain[-1:], schema).selectExpr("*", "'user' AS role")
    rows = link_quotations(messages).collect()
    assert len(rows) == 41
    assert {r.turn: (r.thread, r.depth) for r in rows} == {t: (0, t) for t in range(40)}
    assert link_quotations(messages.filter("false")).count() == 0


def test_quoted_parts_of_a_message(spark):
    # A made-up thread.
    thread = ["one\ntwo\nthree\n\nfour\nfive\n\nsix", "one\ntwo", "> two\n> three\nyes",
              "> four five\n> \n> six\nno", "> one\n> two\n> \n> six\nwell", "> two\n> seven\nwhat?",
              "> one\n> two\nfirst"]
    messages = spark.createDataFrame([(1, t, "user", text) for t, text in enumerate(thread)],
                                     "conv_id long, turn int, role string, text string")
    rows = {r.turn: (r.reply_to, r.n_linked) for r in link_quotations(messages).collect()}
    assert rows == {0: (None, 0), 1: (None, 0), 2: (0, 1), 3: (0, 1), 4: (0, 1), 5: (None, 0), 6: (1, 1)}
