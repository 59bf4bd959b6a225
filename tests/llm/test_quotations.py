"""The messages are made up for the tests."""
import random

import pytest

from payrisk.llm import quotations
from payrisk.llm.quotations import reply_ordered

SCHEMA = "conv_id long, turn int, text string, depth string"


def order(spark, rows):
    found = reply_ordered(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)).orderBy("thread", "opener", "depth", "sent")
    return [tuple(r[c] for c in ("thread", "sent", "reply_to", "opener", "depth", "text")) for r in found.collect()]


def test_nested_quotes_order_replies(spark):
    rows = [(1, 1, "Shall we  meet?"), (1, 2, "> shall we meet?\nYes, Monday."), (1, 3, "New topic"),
            (1, 4, "> > Shall we meet?\n> Yes, Monday.\nFine.\nSee you"), (1, 5, "> New topic\nWhat about it?\n> unknown words"),
            (1, 6, ">Fine.\n> See you\n\nBye"), (2, 1, "> Shall we meet?\nNot in this conversation")]
    assert order(spark, rows) == [
        (1, 1, None, 1, 0, "Shall we  meet?"), (1, 2, 1, 1, 1, "Yes, Monday."), (1, 4, 2, 1, 2, "Fine.\nSee you"),
        (1, 6, 4, 1, 3, "Bye"), (1, 3, None, 3, 0, "New topic"), (1, 5, 3, 3, 1, "What about it?"),
        (2, 1, None, 1, 0, "Not in this conversation")]


def test_long_chain(spark):
    rows = [(1, 0, "m0")] + [(1, i, f"> m{i - 1}\nm{i}") for i in range(1, 40)]
    assert [(r[1], r[4]) for r in order(spark, rows)] == [(i, i) for i in range(40)]


def test_odd_rows(spark):
    assert order(spark, [(1, 1, None), (1, 1, None), (1, 2, ""), (1, 3, "> \n>"), (None, 1, "a"), (2, None, "a")]) == [
        (None, 1, None, 1, 0, "a"), (1, 1, None, 1, 0, ""), (1, 2, None, 2, 0, ""), (1, 3, None, 3, 0, ""),
        (2, None, None, None, 0, "a")]
    assert order(spark, []) == []


def test_every_message_stays(spark):
    rows = [(1, 1, "user", "Hello"), (1, 1, "assistant", "Hello"), (1, 1, "user", "Other"), (1, 1, "user", "Other"),
            (1, None, "user", "> Other\nWhen?"), (None, 2, "user", "> Other\nWhere?"), (1, 2, "assistant", "> Other\nYes")]
    found = reply_ordered(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert sorted((r["role"], r["text"], r["copies"], r["depth"]) for r in found) == [
        ("assistant", "Hello", 1, 0), ("assistant", "Yes", 1, 1), ("user", "Hello", 1, 0), ("user", "Other", 2, 0),
        ("user", "When?", 1, 0), ("user", "Where?", 1, 0)]
    by_text = {r["text"]: r for r in found}
    assert by_text["Yes"]["reply_to_message"] == by_text["Yes"]["opener_message"] == by_text["Other"]["message"]
    assert len({r["message"] for r in found}) == 6


def test_parts_of_messages_are_found(spark):
    rows = [(1, 1, "A first line\nA second line\nOk\n\nA last line"), (1, 2, "Ok"), (1, 3, "> A second line\nOnly this"),
            (1, 4, "> A first line\nYes\n> A second line\nNo"), (1, 5, "> A first line\n> Ok\n> A last line\nMost lines count"),
            (1, 6, "> A first\n> line A second\n> line Ok\n\nWrapped")]
    assert [r[1:] for r in order(spark, rows)] == [
        (1, None, 1, 0, "A first line\nA second line\nOk\n\nA last line"), (3, 1, 1, 1, "Only this"), (4, 1, 1, 1, "Yes\nNo"),
        (5, 1, 1, 1, "Most lines count"), (6, 1, 1, 1, "Wrapped"), (2, None, 2, 0, "Ok")]


@pytest.mark.parametrize("ranges", [1, 7, 500])
def test_repeated_words_point_to_the_latest(spark, monkeypatch, ranges):
    """Each pair of quote and original would be one row of a plain join: a million here."""
    monkeypatch.setattr(quotations, "RANGES", ranges)
    rows = [(1, i, "ok" if i % 3 else "> ok\nyes") for i in range(1, 3000)]
    found = {r[1]: r[2] for r in order(spark, rows)}
    assert found == {i: None if i % 3 else i - 1 for i in range(1, 3000)}


@pytest.mark.parametrize("speakers", [5, 16, 17, 30])
def test_the_number_of_speakers_changes_nothing(spark, speakers):
    rows = [(1, 1, "Bring the map\nBring the lamp")]
    rows += [(1, 2 + i, f"Bring the {'map' if i % 2 else 'lamp'}\nand item {i}") for i in range(2 * speakers)]
    rows += [(1, 1000, "> Bring the map\n> Bring the lamp\nBoth?"), (1, 1001, "> Bring the map\nNo\n> Bring the lamp\nYes")]
    found = {r[1]: r[2] for r in order(spark, rows)}
    assert found[1000] == found[1001] == 1


def replied_to(messages, sent):
    """What message ``sent`` replies to, from all earlier ones; each is a list of ``(level, line)`` without
    two lines alike at one level."""
    def parts(message, level):
        lines = [line for depth, line in message if depth == level]
        stretches, last = [], None
        for depth, line in message:
            if depth == level:
                stretches = [*stretches[:-1], f"{stretches[-1]} {line}"] if last == level else [*stretches, line]
            last = depth
        return lines, list(zip(lines, lines[1:])), stretches

    own = {i: parts(m, 0) for i, m in messages.items() if i < sent}
    for level in sorted({depth for depth, _ in messages[sent]} - {0}):
        lines, pairs, blocks = parts(messages[sent], level)
        latest = {max(speakers) for k, items in enumerate((lines, pairs, blocks)) for item in items
                  if (speakers := [i for i, said in own.items() if item in said[k] or k != 1 and item in said[0] + said[2]])}
        if latest:
            return max(latest, key=lambda i: (len({*lines} & {*own[i][0]}), len({*blocks} & {*own[i][2]}), i))
    return None


def test_equals_a_search_of_all_earlier_messages(spark):
    choose, threads = random.Random(8), {}
    for thread in range(12):
        messages = threads[thread] = {}
        for sent in range(40):
            levels = sorted((choose.choice([0, 0, 1, 1, 2]) for _ in range(choose.randint(1, 5))), key=lambda _: choose.random())
            messages[sent] = list(dict.fromkeys((level, choose.choice("abcdefgh") * 3) for level in levels))
    rows = [(t, sent, "\n".join("> " * level + line for level, line in m)) for t, messages in threads.items() for sent, m in messages.items()]
    assert {(r[0], r[1]): r[2] for r in order(spark, rows)} == {
        (t, sent): replied_to(messages, sent) for t, messages in threads.items() for sent in messages}
