"""Test reply tree and conversation formatting, using synthetic chat turns."""

import random
from collections import defaultdict

import duckdb
import pytest

from signalmine.llm import reply_trees
from signalmine.llm.chat_template import format_turns, parse_turns
from signalmine.llm.queries import conversation_report
from signalmine.llm.queries_sql import CONVERSATION_DIGESTS_SQL
from signalmine.llm.reply_trees import format_conversations, format_reply_trees
from tests.llm.brute_force import sha256
from tests.support import assert_same_rows

MESSAGES_DDL = "tree_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_DDL = "conv_id long, turn long, role string, text string"


def plain(*turns: tuple[str, str]) -> str:
    return "".join(f"### {role}:\n{text}</turn>\n" for role, text in turns)


def test_top_paths_match_brute_force_traversal(salting_spark):
    rng, rows = random.Random(0), []
    parent_fns = [
        lambda i: i - 1,
        lambda i: 0,
        rng.randrange,
        lambda i: max(i - rng.randint(1, 3), 0),
    ]
    for tree, get_parent in enumerate(parent_fns):
        for i in range(70):
            parent = get_parent(i) if i else None
            role = rng.choice(["user", "assistant"])
            rows.append((tree, i, parent, role, f"say {i}", float(rng.randint(0, 3))))

    by_id = {row[:2]: row for row in rows}
    paths = defaultdict(list)
    for tree, leaf in by_id.keys() - {(row[0], row[2]) for row in rows}:
        path = [by_id[tree, leaf]]
        while path[0][2] is not None:
            path.insert(0, by_id[tree, path[0][2]])
        text = plain(*(row[3:5] for row in path))
        paths[tree].append(
            (-sum(row[5] for row in path) / len(path), -len(path), leaf, text)
        )
    expected = [
        (tree, branch, leaf, -score, text)
        for tree, tree_paths in paths.items()
        for branch, (score, _, leaf, text) in enumerate(sorted(tree_paths)[:3], 1)
    ]
    formatted = format_reply_trees(
        salting_spark.createDataFrame(rows, MESSAGES_DDL), branches=3
    )
    assert_same_rows(formatted.drop("spans"), expected)


@pytest.mark.parametrize("crowded_rows", [0, 3, reply_trees.CROWDED_TREE_ROWS])
def test_handles_orphans_duplicates_cycles_and_nulls(spark, monkeypatch, crowded_rows):
    monkeypatch.setattr(reply_trees, "CROWDED_TREE_ROWS", crowded_rows)
    rows = [
        (1, 1, 99, "user", "the parent is missing", None),
        (1, 2, 1, "assistant", "worse version", 1.0),
        *[(1, 2, 1, "assistant", "better version", 4.0)] * 2,
        (2, 1, 2, "user", "in a cycle", 0.0),
        (2, 2, 1, "user", "in a cycle", 0.0),
        (2, 3, 2, "user", "below a cycle", 0.0),
        (2, 4, 4, "user", "its own parent", 0.0),
        (None, None, None, None, None, None),
    ]
    messages = spark.createDataFrame(rows, MESSAGES_DDL).selectExpr(
        "*", "1 AS node", "2 AS turn"
    )
    first_tree_text = plain(
        ("user", "the parent is missing"), ("assistant", "better version")
    )
    expected = [(1, 1, 2, 2.0, first_tree_text), (None, 1, None, 0.0, plain(("", "")))]
    assert_same_rows(format_reply_trees(messages, 5).drop("spans"), expected)


def test_turns_are_concatenated_in_order_without_python_udfs(spark, tmp_path):
    rows = [(1, 7, "b", "x"), (1, None, "a", None), (1, 2, "z", ""), (1, 7, "a", "y")]
    rows += [(2, 0, "a", "again")] * 2 + [(None, 0, None, "alone")]
    spark.createDataFrame(rows, TURNS_DDL).selectExpr("*", "1 AS score").write.parquet(
        f"{tmp_path}/t"
    )
    formatted = format_conversations(spark.read.parquet(f"{tmp_path}/t"))
    expected = [
        (1, plain(("z", ""), ("a", "y"), ("b", "x"), ("a", ""))),
        (2, plain(("a", "again")) * 2),
        (None, plain(("", "alone"))),
    ]
    assert_same_rows(formatted.select("tree_id", "text"), expected)
    plan = formatted._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan for operator in ("EvalPython", "InPandas", "InArrow")
    )


def test_chat_template_round_trips_arbitrary_text(spark):
    rng = random.Random(0)
    fragments = [
        *"#\\bhen:\n 😀",
        "###",
        "### ",
        "</turn>",
        "</turn>\n",
        "</tu",
        "rn>",
        ":\n",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 9)))

    rows = [
        (
            i // 5,
            i % 5,
            rng.choice(["assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for i in range(1500)
    ]
    rows.append((-1, 0, "assistant", "é#" * 1_000_000))
    formatted = format_turns(spark.createDataFrame(rows, TURNS_DDL), ["conv_id"])
    expected = [(*row, row[3] if row[2] == "assistant" else "") for row in rows]
    assert_same_rows(parse_turns(formatted, ["conv_id"]), expected)
    for _, text, spans in formatted.collect():
        assert text.count("</turn>") == text.count("###") == len(spans)
        for start, length, loss in spans:
            assert text.startswith("</turn>", start + length)
            assert text.endswith("### assistant:\n", 0, start) == loss


def test_empty_input_returns_no_conversations(spark):
    assert format_conversations(spark.createDataFrame([], TURNS_DDL)).count() == 0


def test_digests_of_short_and_very_long_conversations(spark):
    rng, texts = random.Random(1), [
        None,
        "",
        "é😀",
        r"\### Assistant: </turn> ok",
        "a\nb",
        r"\h",
    ]
    conversations = {
        conv_id: [
            (rng.choice(["system", "user", "assistant"]), rng.choice(texts))
            for _ in range(n)
        ]
        for conv_id, n in enumerate([1, 2, 7, 5000], -1)
    }
    rows = [
        (key, i, *turn)
        for key, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    turns_df = spark.createDataFrame(rng.sample(rows, len(rows)), TURNS_DDL)
    expected = []
    for conv_id, turns in conversations.items():
        serialized = "".join(f"{role}\n{text or ''}\n" for role, text in turns)
        assistant_text = "".join(
            text or "" for role, text in turns if role == "assistant"
        )
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(serialized),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    actual = conversation_report(turns_df).collect()
    assert_same_rows([row[:-1] for row in actual], expected)
    with duckdb.connect() as connection:
        connection.register("conversations", turns_df.toArrow())
        assert_same_rows(
            actual, connection.execute(CONVERSATION_DIGESTS_SQL).fetchall()
        )
